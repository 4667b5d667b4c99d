"""Exceptions raised by grainwise."""


class GrainwiseError(Exception):
    """Base class for library errors, so a scheduler can distinguish a rejected job from an unexpected crash."""


class DeclarationError(GrainwiseError):
    """A dataset definition is inconsistent or does not declare the requested name."""


class ExtractError(GrainwiseError):
    """An extract is missing or lacks a declared column."""


class IntegrityError(GrainwiseError):
    """Rows violate a declared constraint, or a control total does not match."""


class PublishError(GrainwiseError):
    """A result cannot be published or opened as requested."""
