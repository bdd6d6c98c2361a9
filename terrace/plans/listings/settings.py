"""Settings for the listings jobs."""

import dataclasses
import re
import tomllib
from collections.abc import Sequence

from terrace.errors import SettingsError
from terrace.functions.names import normalized_name

# Flattened names of the columns selected by default: the listing key and twenty attributes.
FIELDS = (
    "id",
    "attributes_name",
    "attributes_agestring",
    "attributes_agegroup",
    "attributes_sex",
    "attributes_breedprimary",
    "attributes_breedstring",
    "attributes_coatlength",
    "attributes_sizegroup",
    "attributes_indooroutdoor",
    "attributes_activitylevel",
    "attributes_newpeoplereaction",
    "attributes_picturethumbnailurl",
    "attributes_picturecount",
    "attributes_isadoptionpending",
    "attributes_isspecialneeds",
    "attributes_iscatsok",
    "attributes_isdogsok",
    "attributes_iskidsok",
    "attributes_ishousetrained",
    "attributes_updateddate",
)


@dataclasses.dataclass(frozen=True)
class ListingsSettings:
    """Column selection and storage settings, validated before any job starts.

    Attributes:
        fields: Flattened names of the columns to select, including ``id``. An empty list selects all columns.
        deduplicate: Whether the cleaned snapshot keeps only the first record per id in each run.
        raw_path: Directory of the raw JSON snapshot. Defaults to a path in the warehouse.
        clean_path: Directory of the cleaned Parquet snapshot. Defaults to a path in the warehouse.
        fallback_path: File containing the offline sample as a JSON array. Defaults to the input table.
        table: Name of the serving table in the warehouse's report layer.
    """

    fields: Sequence[str] = FIELDS
    deduplicate: bool = True
    raw_path: str | None = None
    clean_path: str | None = None
    fallback_path: str | None = None
    table: str = "listings"

    def __post_init__(self) -> None:
        if not isinstance(self.fields, list | tuple) or not all(
            isinstance(name, str) for name in self.fields
        ):
            raise SettingsError("fields must be a list of column names")
        if invalid_fields := [
            name
            for name in self.fields
            if name != normalized_name(name) or self.fields.count(name) > 1
        ]:
            raise SettingsError(
                f"fields must be distinct flattened names such as attributes_agegroup, unlike {invalid_fields}"
            )
        if self.fields and "id" not in self.fields:
            raise SettingsError("fields must include id, the key of the serving table")
        if not isinstance(self.deduplicate, bool):
            raise SettingsError("deduplicate must be true or false")
        paths = [
            path
            for path in (self.raw_path, self.clean_path, self.fallback_path)
            if path is not None
        ]
        if not all(isinstance(path, str) and path.strip() for path in paths):
            raise SettingsError(
                "raw_path, clean_path and fallback_path cannot be blank"
            )
        if len({path.rstrip("/") for path in paths}) < len(paths):
            raise SettingsError("raw_path, clean_path and fallback_path must differ")
        if not isinstance(self.table, str) or not re.fullmatch(
            r"\w+", self.table, re.ASCII
        ):
            raise SettingsError("table must consist of letters, digits and underscores")

    @classmethod
    def from_toml(cls, path: str) -> "ListingsSettings":
        """Load settings from a TOML file keyed by attribute name. Omitted keys use their defaults."""
        try:
            with open(path, "rb") as file:
                values = tomllib.load(file)
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(f"cannot read settings from {path}: {error}") from error
        if unknown_keys := values.keys() - {
            field.name for field in dataclasses.fields(cls)
        }:
            raise SettingsError(
                f"unknown settings in {path}: {', '.join(sorted(unknown_keys))}"
            )
        return cls(**values)


DEFAULTS = ListingsSettings()
