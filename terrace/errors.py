"""Exceptions raised by jobs for data and configuration errors."""


class TerraceError(Exception):
    """Base class for Terrace errors. The CLI converts them to exit code 1."""


class DataQualityError(TerraceError):
    """Rows failed a data quality check that must pass before publishing."""


class MissingSourceError(TerraceError):
    """A required input is missing."""


class SettingsError(TerraceError):
    """A setting is missing or invalid."""


class SizeLimitError(TerraceError):
    """A bounded collection, such as the columns of a wide table, exceeds its size limit."""
