"""Extract bags of features from clinical tables.

A *feature* is a column name (``feature_col``) paired with a non-null value (``feature_val``). A
*cell* is one occurrence of a feature in a table. A *bag* is the set of features of one record (a
person, visit or person-year), stored as one row per record and feature. Features are binary.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.dates import year_of
from wardlens.operators.joins import apply_join_hint
from wardlens.sources.catalogue import EVENT_TABLES
from wardlens.sources.extract import Tables

FeatureColumns = Mapping[str, Sequence[str]]
# Maps a date column name to a year expression; override it for fiscal years or other formats.
YearExtractor = Callable[[str], Column]

FEATURE_KEYS = ("feature_col", "feature_val")
PERSON_KEYS = ("person_id",)
PERSON_YEAR_KEYS = ("person_id", "event_year")
VISIT_KEYS = ("visit_occurrence_id",)

# Feature columns by table for each job type. Streaming checkpoints identify columns by their
# position in WIDE_COLUMNS, so reordering them requires new checkpoints.
DATED_COLUMNS = {
    "condition_occurrence": ("condition_concept_id",),
    "procedure_occurrence": ("procedure_concept_id",),
    "drug_exposure": ("drug_concept_id",),
    "measurement": ("measurement_concept_id",),
}
YEARLY_DEMOGRAPHICS = ("year_of_birth", "gender_concept_id", "race_concept_id")
YEARLY_COLUMNS = {**DATED_COLUMNS, "person": YEARLY_DEMOGRAPHICS}
CLINICAL_COLUMNS = {**DATED_COLUMNS, "observation": ("observation_concept_id",)}
VISIT_COLUMNS = {
    **CLINICAL_COLUMNS,
    "visit_occurrence": ("visit_concept_id", "visit_type_concept_id"),
}
MORTALITY_COLUMNS = {
    **VISIT_COLUMNS,
    "person": (*YEARLY_DEMOGRAPHICS, "ethnicity_concept_id"),
}
DEFAULT_COLUMNS = {
    **MORTALITY_COLUMNS,
    "device_exposure": ("device_concept_id", "device_type_concept_id"),
}
WIDE_COLUMNS = {
    **DEFAULT_COLUMNS,
    "person": (*DEFAULT_COLUMNS["person"], "location_id"),
    "visit_occurrence": (
        *DEFAULT_COLUMNS["visit_occurrence"],
        "visit_source_concept_id",
    ),
}


def column_names(columns: FeatureColumns) -> list[str]:
    return [name for names in columns.values() for name in names]


def get_source_table(columns: FeatureColumns) -> Column:
    """Return an expression that maps feature_col to the name of its source table."""
    map_entries = (
        f"'{name}', '{table}'" for table, names in columns.items() for name in names
    )
    return F.expr(f"map({', '.join(map_entries)})[feature_col]")


def unpivot(
    df: DataFrame,
    value_columns: Sequence[str],
    keys: Sequence[str | Column] = PERSON_KEYS,
) -> DataFrame:
    """Unpivot ``value_columns`` into ``keys``, feature_col and feature_val, dropping null values."""
    if len(value_columns) == 1:
        feature_exprs = [
            f"'{value_columns[0]}' AS feature_col",
            f"bigint({value_columns[0]}) AS feature_val",
        ]
    else:
        stack_args = ", ".join(f"'{name}', bigint({name})" for name in value_columns)
        feature_exprs = [
            f"stack({len(value_columns)}, {stack_args}) AS (feature_col, feature_val)"
        ]
    return df.select(*keys, *map(F.expr, feature_exprs)).where(
        "feature_val IS NOT NULL"
    )


def extract_feature_cells(
    tables: Tables,
    columns: FeatureColumns = DEFAULT_COLUMNS,
    keys: Sequence[str] = PERSON_KEYS,
) -> DataFrame:
    """Return all cells of the given columns, including duplicates and orphaned rows."""
    unpivoted = (
        unpivot(tables[table], names, keys) for table, names in columns.items()
    )
    return reduce(DataFrame.union, unpivoted)


def apply_with_encoded_columns(
    cells: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    columns: FeatureColumns = WIDE_COLUMNS,
) -> DataFrame:
    """Apply ``transform`` with feature_col integer-encoded, which cuts its shuffle by a third."""
    names_array = f"array({', '.join(map(repr, column_names(columns)))})"
    encoded = cells.withColumn(
        "feature_col", F.expr(f"int(array_position({names_array}, feature_col))")
    )
    # Spark treats plain element_at as non-nullable, even if the transform produces a null index.
    return transform(encoded).withColumn(
        "feature_col", F.expr(f"try_element_at({names_array}, feature_col)")
    )


def deduplicate_cells(
    cells: DataFrame, columns: FeatureColumns = WIDE_COLUMNS
) -> DataFrame:
    """Deduplicate ``cells`` extracted from the given columns.

    Duplicates are removed map-side first, then after a shuffle by record *and* feature. A skewed
    record is therefore spread over all tasks and ends up with at most one row per feature.
    """
    return apply_with_encoded_columns(cells, DataFrame.distinct, columns)


def build_feature_bags(
    cells: DataFrame,
    records: DataFrame,
    keys: Sequence[str] = PERSON_KEYS,
    columns: FeatureColumns = WIDE_COLUMNS,
) -> DataFrame:
    """Deduplicate ``cells`` and join them to ``records``, which must have one row per key."""

    def deduplicate_and_join(encoded: DataFrame) -> DataFrame:
        return encoded.distinct().join(apply_join_hint(records), list(keys))

    return apply_with_encoded_columns(cells, deduplicate_and_join, columns)


def build_person_bags(
    tables: Tables, columns: FeatureColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Return the distinct features of each person in the person table."""
    persons = tables["person"].select(*PERSON_KEYS)
    return build_feature_bags(
        extract_feature_cells(tables, columns), persons, PERSON_KEYS, columns
    )


def get_distinct_visits(tables: Tables) -> DataFrame:
    return tables["visit_occurrence"].select(*VISIT_KEYS).distinct()


def build_visit_bags(tables: Tables) -> DataFrame:
    """Return the distinct features of each visit in the visit table."""
    return build_feature_bags(
        extract_feature_cells(tables, VISIT_COLUMNS, VISIT_KEYS),
        get_distinct_visits(tables),
        VISIT_KEYS,
    )


def extract_dated_cells(
    tables: Tables,
    columns: FeatureColumns = DATED_COLUMNS,
    to_year: YearExtractor = year_of,
) -> DataFrame:
    """Return cells keyed by person and event year, dropping those without a year."""

    def unpivot_table(table: str) -> DataFrame:
        year = to_year(EVENT_TABLES[table].date).alias("event_year")
        return unpivot(tables[table], columns[table], ("person_id", year))

    return reduce(DataFrame.union, map(unpivot_table, columns)).where(
        "event_year IS NOT NULL"
    )


def person_years(tables: Tables, to_year: YearExtractor = year_of) -> DataFrame:
    """Return the distinct (person_id, event_year) pairs of known persons with a dated feature."""
    years = (
        extract_dated_cells(tables, to_year=to_year)
        .select(*PERSON_YEAR_KEYS)
        .distinct()
    )
    return years.join(tables["person"], "person_id", "left_semi")


def build_person_year_bags(
    tables: Tables, to_year: YearExtractor = year_of
) -> DataFrame:
    """Return the features of each person-year: that year's events and the person's demographics."""
    # The second grouping set adds one null-feature row per person-year, which is then expanded
    # into the demographic features. This way the event tables are scanned and shuffled only once.
    cell_keys = [*PERSON_YEAR_KEYS, *FEATURE_KEYS]
    grouped = apply_with_encoded_columns(
        extract_dated_cells(tables, to_year=to_year),
        lambda cells: cells.groupingSets(
            [cell_keys, PERSON_YEAR_KEYS], *cell_keys
        ).count(),
    )
    demographic_structs = ", ".join(
        f"struct('{name}' AS feature_col, bigint({name}) AS feature_val)"
        for name in YEARLY_DEMOGRAPHICS
    )
    event_struct = "struct(feature_col, feature_val)"
    return (
        grouped.join(tables["person"], "person_id")
        .selectExpr(
            *PERSON_YEAR_KEYS,
            f"inline(if(feature_col IS NULL, array({demographic_structs}), array({event_struct})))",
        )
        .where("feature_val IS NOT NULL")
    )
