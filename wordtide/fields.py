"""Catalog field definitions: which keys are stored, with what data type and role."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from itertools import count
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col

from wordtide.functions.dates import BUCKETS, TimeBucket

TIME = "time"
CATEGORICAL = "categorical"
HIDDEN = "etc"
SEARCHSTRING = "searchstring"
SPARSE = "sparse"

# Spark collation that ignores case, accents, Unicode normalization form and trailing spaces.
LENIENT_COLLATION = "UNICODE_CI_AI_RTRIM"

# Spark types for the declared value types that are not stored as strings.
NUMERIC_TYPES = {"integer": "bigint", "decimal": "decimal(9,4)"}

# Built-in columns that the index stores alongside the catalog fields.
RESERVED_NAMES = ("doc_id", "filename", "line_no", "nwords", "pos")


def named(name: str) -> Column:
    """Reference a column by quoted name, since names from data may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


@dataclass(frozen=True)
class Field:
    """The definition of a catalog field.

    Attributes:
        name: The column name, which is also the catalog key unless ``key`` is set.
        role: ``time`` and ``categorical`` fields are exposed to searches, and categorical fields
            are dictionary-encoded. ``etc``, ``searchstring`` and ``sparse`` fields are stored but
            hidden. A ``sparse`` field collects all keys that are not mapped to another field.
        value_type: ``character``, ``text``, ``integer`` or ``decimal``.
        unique: False if a record may contain a list of values.
        derived: The time buckets that replace a time field, or None to store it unchanged.
        label: The display name, if it differs from ``name``.
        key: The key in a JSON catalog, if it cannot be used as the column name.
        any_number: Whether a text field accepts any JSON number verbatim, or only integers.
        collation: A Spark collation, such as ``LENIENT_COLLATION``. Categorical values that are
            equal under it share one id and label. None uses exact comparison.
    """

    name: str
    role: str = CATEGORICAL
    value_type: str = "character"
    unique: bool = True
    derived: tuple[TimeBucket, ...] | None = None
    label: str | None = None
    key: str | None = None
    any_number: bool = False
    collation: str | None = None

    def __post_init__(self) -> None:
        if self.collation and not self.is_categorical:
            raise ValueError(
                f"{self.name!r} is no category, so it cannot have a collation"
            )
        if self.role == SPARSE and (self.unique or self.name.lower() == "key"):
            raise ValueError("A sparse field is not unique, and cannot be named 'key'")

    @property
    def catalog_key(self) -> str:
        return self.name if self.key is None else self.key

    @property
    def column(self) -> Column:
        return named(self.name)

    @property
    def id_name(self) -> str:
        """Name of the column that holds a categorical field's dictionary id."""
        return f"{self.name}__id"

    @property
    def is_categorical(self) -> bool:
        return self.role == CATEGORICAL

    @property
    def is_public(self) -> bool:
        return self.role in (TIME, CATEGORICAL)

    @property
    def is_bucketed(self) -> bool:
        return self.role == TIME and self.derived is not None

    @property
    def spark_type(self) -> str:
        """Spark type of one value. Categorical fields are strings regardless of declared type."""
        if self.role == SPARSE:
            return "variant"
        return (
            "string"
            if self.is_categorical
            else NUMERIC_TYPES.get(self.value_type, "string")
        )

    @property
    def buckets(self) -> dict[str, TimeBucket]:
        """The supported time buckets that replace this field, keyed by column name."""
        declared = self.derived if self.is_bucketed else ()
        return {
            f"{self.name}_{bucket.suffix}": bucket
            for bucket in declared
            if bucket in BUCKETS
        }

    @property
    def unsupported_buckets(self) -> list[TimeBucket]:
        declared = self.derived if self.is_bucketed else ()
        return [bucket for bucket in dict.fromkeys(declared) if bucket not in BUCKETS]

    @classmethod
    def from_description(cls, description: Mapping[str, Any]) -> Field:
        """Create a field from one entry of a field descriptions file."""
        derived = description.get("derived")
        if derived is not None:
            derived = tuple(
                TimeBucket(entry.get("resolution"), entry.get("aggregate"))
                for entry in derived
                if entry is not None
            )
        return cls(
            name=description["field"],
            role=description["datatype"],
            value_type=description.get("type") or "character",
            unique=description.get("unique") is not False,
            derived=derived,
            label=description.get("name"),
            key=description.get("key"),
            any_number=description.get("any_number", False),
            collation=description.get("collation"),
        )

    def to_description(self) -> dict[str, Any]:
        """Serialize this field as an entry of a field descriptions file."""
        description = {
            "field": self.name,
            "datatype": self.role,
            "type": self.value_type,
            "unique": self.unique,
        }
        if self.derived is not None:
            description["derived"] = [
                {
                    key: value
                    for key, value in bucket._asdict().items()
                    if value is not None
                }
                for bucket in self.derived
            ]
        if self.label is not None:
            description["name"] = self.label
        if self.key is not None:
            description["key"] = self.key
        if self.any_number:
            description["any_number"] = True
        if self.collation:
            description["collation"] = self.collation
        return description


def expand_derived_fields(fields: Iterable[Field]) -> list[Field]:
    """Return the stored fields, expanding each bucketed time field into one field per bucket."""
    stored_fields = []
    for field in fields:
        if field.is_bucketed:
            stored_fields += [Field(name, TIME, "integer") for name in field.buckets]
        else:
            stored_fields.append(field)
    return stored_fields


def check_name_collisions(fields: Iterable[Field]) -> None:
    """Raise ValueError on duplicate stored column names, ignoring case as Spark does."""
    names = list(RESERVED_NAMES)
    for field in expand_derived_fields(fields):
        names += [field.name, field.id_name] if field.is_categorical else [field.name]
    duplicates = sorted(
        name for name, n in Counter(map(str.lower, names)).items() if n > 1
    )
    if duplicates:
        raise ValueError(f"Field names collide: {', '.join(duplicates)}")


def resolve_name_collisions(fields: Iterable[Field], *reserved: str) -> list[Field]:
    """Add a numeric suffix to empty or conflicting names, e.g. ``Series_2`` after ``series``."""
    used_names = {"", *RESERVED_NAMES, *map(str.lower, reserved)}
    resolved = []
    for field in fields:
        candidate, suffixes = field, count(2)
        while (
            names := {candidate.name.lower(), candidate.id_name.lower()}
        ) & used_names:
            candidate = replace(
                field, name=f"{field.name}_{next(suffixes)}", key=field.catalog_key
            )
        used_names |= names
        resolved.append(candidate)
    return resolved
