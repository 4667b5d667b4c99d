"""Round-trip tests for bit-packed token files. The corrupt files are synthetic."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from grainwise.llm import token_files
from grainwise.llm.queries import BYTE_TOKENIZER, stored_token_ids
from grainwise.llm.token_files import read_token_files, write_token_files
from grainwise.llm.token_shards import (
    IDS_PER_BLOCK,
    ShardReader,
    ShardWriter,
    pack_bits,
    unpack_bits,
    bit_width_for_vocabulary,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_generated_rows,
    library_encoder,
)
from tests.support import assert_same_rows, get_generated_tables_dir


def expected_stored_rows(rows, model, eos_id):
    """Return the rows expected from `read_token_files`, given documents in storage order."""
    encoded_docs = [
        np.array([*library_encoder(model)(text or ""), eos_id], "<u4")
        for _, text in rows
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    return [
        (row[0], offset, len(ids), ids.tobytes())
        for row, offset, ids in zip(rows, offsets, encoded_docs, strict=False)
    ]


@pytest.mark.parametrize("width", range(1, 33))
def test_packs_ids_lsb_first_without_padding_between_ids(width):
    for count in (0, 1, 7, 8, 1001):
        ids = (
            np.random.default_rng(count)
            .integers(2**width, size=count)
            .astype(np.uint32)
        )
        packed_int = sum(int(value) << index * width for index, value in enumerate(ids))
        assert pack_bits(ids, width) == packed_int.to_bytes(
            -(-count * width // 8), "little"
        )
        assert unpack_bits(pack_bits(ids, width), width, count).tolist() == ids.tolist()


def test_uses_minimum_bit_width_and_rejects_overflow():
    assert [
        bit_width_for_vocabulary(size)
        for size in (1, 2, 32_000, 50_257, 65_536, 65_537)
    ] == [1, 1, 15, 16, 16, 17]
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


def test_range_reads_use_only_overlapping_blocks_and_detect_corruption(tmp_path):
    path = tmp_path / "shard"
    ids = np.arange(3 * IDS_PER_BLOCK + 5, dtype=np.uint32) % 2**11
    writer = ShardWriter(str(path), 11)
    writer.append(pa.array([None, 4]), ids[:100], np.array([1, 99]))
    writer.append(pa.array([9]), ids[100:], np.array([len(ids) - 100]))
    writer.finish()
    with ShardReader(str(path)) as shard:
        for start, stop in [
            (0, 0),
            (5, 6),
            (IDS_PER_BLOCK - 1, IDS_PER_BLOCK + 1),
            (IDS_PER_BLOCK, 2 * IDS_PER_BLOCK),
            (7, len(ids)),
        ]:
            assert shard.ids(start, stop).tolist() == ids[start:stop].tolist()
        assert shard.document(4).tolist() == ids[1:100].tolist()
        with pytest.raises(KeyError):
            shard.document(5)

    content = path.read_bytes()
    path.write_bytes(b"?" + content[1:])
    with ShardReader(str(path)) as shard:
        assert len(shard.ids(IDS_PER_BLOCK, len(ids))) == len(ids) - IDS_PER_BLOCK
        with pytest.raises(ValueError, match="block 0"):
            shard.ids(0, 1)
    path.write_bytes(content[:-1])
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(str(path))


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path, as_if_large):
    output_dir = tmp_path / "100% the team's ids"
    model = "piece_bpe_32k.model"
    rows = [
        (None, "a"),
        (None, "b"),
        (-3, "same"),
        (-3, "same"),
        (-3, "tie"),
        *enumerate(EDGE_CASE_TEXTS + ["filler"] * 400),
    ]
    manifest = write_token_files(
        create_documents_df(spark, rows[::-1]),
        str(output_dir),
        model,
        2,
        shard_tokens=1,
    ).collect()
    assert len(manifest) > 4
    with ShardReader(str(output_dir / manifest[0].file)) as shard:
        assert shard.width == 15
    assert_same_rows(
        read_token_files(spark, str(output_dir)), expected_stored_rows(rows, model, 2)
    )
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, rows), str(output_dir), model, 2)


def test_ignores_shards_from_failed_task_attempts(
    spark, tmp_path, monkeypatch, as_if_large
):
    class FailOnceShardWriter(ShardWriter):
        def finish(self):
            doc_ids = super().finish()
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")
            return doc_ids

    monkeypatch.setattr(token_files, "ShardWriter", FailOnceShardWriter)
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(40)]
    manifest_df = write_token_files(
        create_documents_df(spark, rows), str(tmp_path), BYTE_TOKENIZER, 0
    )
    assert len(list(tmp_path.glob("shards/*"))) == 2 * manifest_df.count()
    assert_same_rows(
        read_token_files(spark, str(tmp_path)),
        expected_stored_rows(rows, BYTE_TOKENIZER, 0),
    )


def test_stored_token_ids_reports_offsets_lengths_and_checksums(spark, tmp_path):
    rows = expected_stored_rows(
        sorted(
            (row["doc_id"], row["text"]) for row in read_generated_rows("documents")
        ),
        BYTE_TOKENIZER,
        0,
    )
    summary_df = stored_token_ids(
        spark, get_generated_tables_dir("sf0.001"), str(tmp_path)
    )
    assert_same_rows(summary_df, [(*row[:3], zlib.crc32(row[3])) for row in rows])
    assert sum(file.stat().st_size for file in tmp_path.glob("shards/*")) < 2.05 * sum(
        row[2] for row in rows
    )
