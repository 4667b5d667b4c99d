"""Dataset declarations: tables, columns, foreign keys, views and control totals.

A declaration is plain data. Loads, checks and reports are all driven by it, so adding a dataset
requires only a declaration and no code.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from enum import StrEnum
from string import Formatter
from typing import Any, NamedTuple

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from grainwise.errors import DeclarationError

_IDENTIFIER_PATTERN = re.compile(r"[a-z][a-z0-9_]*")
_DECIMAL_TYPE_PATTERN = re.compile(r"decimal\((\d+),(\d+)\)")
_PRIMITIVE_TYPES = {"bigint": LongType(), "int": IntegerType(), "string": StringType()}


class Repeats(StrEnum):
    """The guarantee a table's source makes about rows with duplicate keys.

    Reports on raw extracts use this to deduplicate as cheaply as possible. Loads do not rely on it.
    """

    NEVER = "never"
    COPIES = "copies"
    ANYTHING = "anything"


class Measure(StrEnum):
    """Control total types, and the meaning of a control's `argument` for each."""

    SUM = "sum"  # a SQL expression to sum
    COUNT = "count"  # a SQL predicate; counts the matching rows
    JOINED = (
        "joined"  # a foreign key; counts the rows after joining to the parent table
    )
    CHILDLESS = "childless"  # a foreign key; counts the parent rows it never references


def parse_data_type(name: str) -> DataType:
    """Return the Spark data type for a declared type name."""
    if decimal_match := _DECIMAL_TYPE_PATTERN.fullmatch(name):
        return DecimalType(int(decimal_match[1]), int(decimal_match[2]))
    if name not in _PRIMITIVE_TYPES:
        raise DeclarationError(
            f"unknown type {name!r}; use bigint, int, string or decimal(p,s)"
        )
    return _PRIMITIVE_TYPES[name]


def _validate_names(kind: str, names: list[str]) -> None:
    for name in names:
        if not _IDENTIFIER_PATTERN.fullmatch(name):
            raise DeclarationError(
                f"{kind} name {name!r} is not a lower-case identifier"
            )
        if names.count(name) > 1:
            raise DeclarationError(f"{kind} {name!r} is declared twice")


@dataclass(frozen=True)
class Field:
    """A column definition.

    Attributes:
        parent: the referenced table, if this column is a foreign key.
        holds: the logical type of a string column, "date" or "time". It is stored as a string and parsed in views.
        arrives_as: the type in raw extracts, if the source type is less strict than the declared one.
        codes: the documented values. They are profiled but never enforced.
    """

    name: str
    type: str
    required: bool = True
    parent: str | None = None
    holds: str | None = None
    arrives_as: str | None = None
    codes: tuple[str, ...] = ()
    comment: str = ""

    def __post_init__(self) -> None:
        parse_data_type(self.type)
        if self.holds not in (None, "date", "time"):
            raise DeclarationError(
                f"column {self.name} can hold 'date' or 'time', not {self.holds!r}"
            )

    def struct_field(self, type_name: str) -> StructField:
        """Build the column's StructField. Parquet cannot enforce NOT NULL, so it is recorded in the metadata."""
        metadata = {"required": self.required} | (
            {"comment": self.comment} if self.comment else {}
        )
        return StructField(self.name, parse_data_type(type_name), metadata=metadata)


@dataclass(frozen=True)
class Table:
    """A table definition. The first column is the primary key, and `grain` describes what one row represents."""

    name: str
    grain: str
    fields: tuple[Field, ...]
    repeats: Repeats = Repeats.ANYTHING

    def __post_init__(self) -> None:
        _validate_names("column", self.columns)
        if (
            not self.fields
            or self.fields[0].type not in ("bigint", "int")
            or not self.fields[0].required
        ):
            raise DeclarationError(
                f"table {self.name} must start with a required integer key"
            )

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def optional(self) -> list[str]:
        return [field.name for field in self.fields if not field.required]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def parents(self) -> list[str]:
        """The tables referenced by this table's foreign keys, excluding itself."""
        return sorted({field.parent for field in self.foreign_keys} - {self.name})

    @property
    def schema(self) -> StructType:
        """The schema of the stored table."""
        return StructType([field.struct_field(field.type) for field in self.fields])

    @property
    def extract_schema(self) -> StructType:
        """The schema of a raw Parquet extract."""
        return StructType(
            [
                field.struct_field(field.arrives_as or field.type)
                for field in self.fields
            ]
        )

    def as_delivered(self) -> Table:
        """Return a copy of this table with the column types of its raw extracts."""
        return replace(
            self,
            fields=tuple(
                replace(field, type=field.arrives_as or field.type)
                for field in self.fields
            ),
        )

    def field(self, name: str) -> Field:
        for field in self.fields:
            if field.name == name:
                return field
        raise DeclarationError(f"table {self.name} has no column {name!r}")


class ViewSource(NamedTuple):
    """A parsed placeholder from a view's SQL template."""

    name: str
    distinct: bool
    where: str

    def filtered(self, relation: str) -> str:
        return (
            f"(SELECT * FROM {relation} WHERE {self.where})" if self.where else relation
        )


@dataclass(frozen=True)
class View:
    """A named, non-materialized query. Its `sql` references tables and earlier views through placeholders:

        {orders}                           the table as is
        {distinct_orders}                  deduplicated, which costs nothing after a load
        {distinct_orders:status = 'paid'}  filtered before deduplication

    Escape a literal brace by doubling it.
    """

    name: str
    comment: str
    sql: str

    def render(self, resolve_source: Callable[[ViewSource], str]) -> str:
        """Render the query, replacing each placeholder with the SQL returned by `resolve_source`."""
        query = ""
        for text, placeholder, where, _ in Formatter().parse(self.sql):
            query += text
            if placeholder:
                query += resolve_source(
                    ViewSource(
                        placeholder.removeprefix("distinct_"),
                        placeholder.startswith("distinct_"),
                        where,
                    )
                )
        return query


@dataclass(frozen=True)
class Control:
    """A control total. A load fails if the total differs between the accepted rows and the written files."""

    name: str
    measure: Measure
    table: str
    argument: str


@dataclass(frozen=True)
class Dataset:
    """Related tables that are loaded and published together, ordered with parents before children."""

    name: str
    tables: tuple[Table, ...]
    views: tuple[View, ...] = ()
    controls: tuple[Control, ...] = ()

    def __post_init__(self) -> None:
        _validate_names("dataset", [self.name])
        _validate_names(
            "table or view", [item.name for item in (*self.tables, *self.views)]
        )
        _validate_names("control", [control.name for control in self.controls])
        declared = set()
        for table in self.tables:
            declared.add(table.name)
            parents = [field.parent for field in table.foreign_keys]
            if undeclared := set(parents) - declared:
                raise DeclarationError(
                    f"{table.name} points at {sorted(undeclared)}, not declared before it"
                )
            if parents.count(table.name) > 1:
                raise DeclarationError(
                    f"{table.name} may point at itself through one column only"
                )
        # Rendering validates that each view references only tables and views declared before it.
        self.standalone_views()
        for control in self.controls:
            table = self.table(control.table)
            requires_foreign_key = control.measure in (
                Measure.JOINED,
                Measure.CHILDLESS,
            )
            if requires_foreign_key and not table.field(control.argument).parent:
                raise DeclarationError(
                    f"control {control.name}: {control.argument} is no foreign key"
                )

    @property
    def metrics(self) -> list[str]:
        """The metric names reported in a load's control totals."""
        return [
            *map(self.full_name, self.tables),
            *(control.name for control in self.controls),
            "rejected_rows",
        ]

    def table(self, name: str) -> Table:
        for table in self.tables:
            if table.name == name:
                return table
        raise DeclarationError(f"dataset {self.name} has no table {name!r}")

    def view(self, name: str) -> View:
        for view in self.views:
            if view.name == name:
                return view
        raise DeclarationError(f"dataset {self.name} has no view {name!r}")

    def only(self, *names: str) -> Dataset:
        """Return a dataset with only the named tables, dropping controls and foreign keys to other tables.

        All views are retained, so they must not reference an excluded table.
        """

        def drop_external_foreign_keys(table: Table) -> Table:
            fields = (
                field if field.parent in names else replace(field, parent=None)
                for field in table.fields
            )
            return replace(table, fields=tuple(fields))

        return Dataset(
            self.name,
            tuple(
                drop_external_foreign_keys(table)
                for table in self.tables
                if table.name in names
            ),
            self.views,
        )

    def standalone_views(self) -> list[str]:
        """Render each view's query against stub tables so that Spark can validate it without any data."""
        sql_by_name = {}
        for table in self.tables:
            null_columns = ", ".join(
                f"CAST(NULL AS {field.type}) AS `{field.name}`"
                for field in table.fields
            )
            sql_by_name[table.name] = f"SELECT {null_columns}"

        def resolve_stub(source: ViewSource) -> str:
            if source.name not in sql_by_name:
                raise DeclarationError(
                    f"a view reads {source.name!r}, which is not declared before it"
                )
            return source.filtered(f"({sql_by_name[source.name]})")

        for view in self.views:
            sql_by_name[view.name] = view.render(resolve_stub)
        return [sql_by_name[view.name] for view in self.views]

    def full_name(self, table: Table) -> str:
        """Return the dataset-qualified table name used in extracts and reports, e.g. `retail_orders`."""
        return f"{self.name}_{table.name}"

    @classmethod
    def from_dict(cls, declaration: Mapping[str, Any]) -> Dataset:
        """Build a dataset from a parsed TOML or JSON declaration. This is the inverse of `dataclasses.asdict`."""

        def parse_field(spec: Mapping[str, Any]) -> Field:
            return Field(**{**spec, "codes": tuple(spec.get("codes", ()))})

        def parse_table(spec: Mapping[str, Any]) -> Table:
            repeats = Repeats(spec.get("repeats", Repeats.ANYTHING))
            return Table(
                **{
                    **spec,
                    "fields": tuple(map(parse_field, spec["fields"])),
                    "repeats": repeats,
                }
            )

        def parse_control(spec: Mapping[str, Any]) -> Control:
            return Control(
                spec["name"], Measure(spec["measure"]), spec["table"], spec["argument"]
            )

        try:
            return cls(
                name=declaration["name"],
                tables=tuple(map(parse_table, declaration["tables"])),
                views=tuple(View(**spec) for spec in declaration.get("views", ())),
                controls=tuple(map(parse_control, declaration.get("controls", ()))),
            )
        except (KeyError, TypeError, ValueError) as error:
            raise DeclarationError(
                f"malformed dataset declaration: {error!r}"
            ) from error
