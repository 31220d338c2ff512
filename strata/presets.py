"""Dataset settings: field names, the state-to-region code list and default table names."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Brazilian state codes by region, as the silver layer classifies them. Anything else,
# NULL and '' included, is UNKNOWN.
REGION_STATES: dict[str, tuple[str, ...]] = {
    "SUDESTE": ("ES", "MG", "RJ", "SP"),
    "SUL": ("PR", "RS", "SC"),
    "CENTRO_OESTE": ("DF", "GO", "MS", "MT"),
    "NORDESTE": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "NORTE": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
}
UNKNOWN_REGION = "UNKNOWN"

# All 27 valid state codes, in alphabetical order.
STATE_CODES: tuple[str, ...] = tuple(sorted(c for codes in REGION_STATES.values() for c in codes))

# Header of the second file layout, which adds a population column.
SECOND_LAYOUT_HEADER: tuple[str, ...] = ("municipio_id", "municipio_name", "state", "population")

# The ingestion date used when a run does not pin one.
DEFAULT_RUN_DATE = dt.date(2024, 1, 15)


@dataclass(frozen=True)
class DatasetSpec:
    """How one delimited dataset is refined through the three layers.

    ``fields`` name the raw columns by position. Silver drops rows whose ``key`` is NULL,
    casts the key leniently to ``key_type``, upper-cases ``text_columns`` after trimming and
    derives ``class_column`` from ``class_source`` through ``class_groups``. Gold counts silver
    rows per ``group_by`` with the latest ingestion date.
    """

    name: str
    fields: tuple[str, ...]
    key: str
    key_type: str = "int"
    text_columns: tuple[str, ...] = ()
    class_source: str | None = None
    class_column: str | None = None
    class_groups: dict[str, tuple[str, ...]] = field(default_factory=dict)
    class_default: str = UNKNOWN_REGION
    group_by: str | None = None
    count_as: str = "row_count"
    latest_as: str = "reference_ingestion_date"
    sep: str = ";"


MUNICIPALITIES = DatasetSpec(
    name="municipios",
    fields=("municipio_id", "municipio_name", "state"),
    key="municipio_id",
    key_type="int",
    text_columns=("municipio_name", "state"),
    class_source="state",
    class_column="region",
    class_groups=REGION_STATES,
    group_by="state",
    count_as="municipality_count",
)


# Municipalities with their population, as second-layout files deliver it, counted by region.
MUNICIPALITIES_BY_REGION = DatasetSpec(
    name="municipios_population",
    fields=SECOND_LAYOUT_HEADER,
    key="municipio_id",
    key_type="int",
    text_columns=("municipio_name", "state"),
    class_source="state",
    class_column="region",
    class_groups=REGION_STATES,
    group_by="region",
    count_as="municipality_count",
)
