"""Table schemas for an OMOP-style extract, and the columns that jobs load from each table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class TableSchema:
    """A table schema as DDL, split into default columns (``useful``) and the rest (``other``)."""

    useful: str
    other: str = ""

    @property
    def schema(self) -> str:
        return f"{self.useful}, {self.other}" if self.other else self.useful

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    @property
    def useful_columns(self) -> list[str]:
        return [column.split()[0] for column in self.useful.split(",")]


@dataclass(frozen=True)
class EventColumns:
    """The names of an event table's row ID, primary concept and (start) date columns."""

    row_id: str
    concept: str
    date: str


# OMOP common data model column names as they appear in extracts. Dates arrive as strings.
# The drug_exposure_* date columns in device_exposure are not a typo; they match the source data.
TABLE_SCHEMAS = {
    "person": TableSchema(
        useful="person_id BIGINT, gender_concept_id BIGINT, year_of_birth INT,"
        " month_of_birth INT, day_of_birth INT, time_of_birth STRING, race_concept_id BIGINT,"
        " ethnicity_concept_id BIGINT",
        other="location_id BIGINT, provider_id BIGINT, care_site_id BIGINT,"
        " person_source_value STRING, gender_source_value STRING,"
        " gender_source_concept_id BIGINT, race_source_value STRING,"
        " race_source_concept_id BIGINT, ethnicity_source_value STRING,"
        " ethnicity_source_concept_id BIGINT",
    ),
    "observation_period": TableSchema(
        useful="observation_period_id BIGINT, person_id BIGINT,"
        " observation_period_start_date STRING, observation_period_end_date STRING,"
        " period_type_concept_id BIGINT",
    ),
    "death": TableSchema(
        useful="person_id BIGINT, death_date STRING, death_type_concept_id BIGINT",
        other="cause_concept_id BIGINT, cause_source_value STRING, cause_source_concept_id BIGINT",
    ),
    "visit_occurrence": TableSchema(
        useful="visit_occurrence_id BIGINT, person_id BIGINT, visit_concept_id BIGINT,"
        " visit_start_date STRING, visit_end_date STRING, visit_type_concept_id BIGINT",
        other="visit_start_time STRING, visit_end_time STRING, provider_id BIGINT,"
        " care_site_id BIGINT, visit_source_value STRING, visit_source_concept_id BIGINT",
    ),
    "procedure_occurrence": TableSchema(
        useful="procedure_occurrence_id BIGINT, person_id BIGINT, procedure_concept_id BIGINT,"
        " procedure_date STRING, procedure_type_concept_id BIGINT, visit_occurrence_id BIGINT",
        other="modifier_concept_id BIGINT, quantity INT, provider_id BIGINT,"
        " procedure_source_value STRING, procedure_source_concept_id BIGINT,"
        " qualifier_source_value STRING",
    ),
    "drug_exposure": TableSchema(
        useful="drug_exposure_id BIGINT, person_id BIGINT, drug_concept_id BIGINT,"
        " drug_exposure_start_date STRING, drug_type_concept_id BIGINT, quantity DOUBLE,"
        " visit_occurrence_id BIGINT",
        other="drug_exposure_end_date STRING, stop_reason STRING, refills INT, days_supply INT,"
        " sig STRING, route_concept_id BIGINT, effective_drug_dose DOUBLE,"
        " dose_unit_concept_id BIGINT, lot_number STRING, provider_id BIGINT,"
        " drug_source_value STRING, drug_source_concept_id BIGINT, route_source_value STRING,"
        " dose_unit_source_value STRING",
    ),
    "condition_occurrence": TableSchema(
        useful="condition_occurrence_id BIGINT, person_id BIGINT, condition_concept_id BIGINT,"
        " condition_start_date STRING, condition_type_concept_id BIGINT,"
        " visit_occurrence_id BIGINT",
        other="condition_end_date STRING, stop_reason STRING, provider_id BIGINT,"
        " condition_source_value STRING, condition_source_concept_id BIGINT",
    ),
    "measurement": TableSchema(
        useful="measurement_id BIGINT, person_id BIGINT, measurement_concept_id BIGINT,"
        " measurement_date STRING, measurement_time STRING, measurement_type_concept_id BIGINT,"
        " value_as_number DOUBLE, unit_concept_id BIGINT, range_low DOUBLE, range_high DOUBLE,"
        " visit_occurrence_id BIGINT",
        other="operator_concept_id BIGINT, value_as_concept_id BIGINT, provider_id BIGINT,"
        " measurement_source_value STRING, measurement_source_concept_id BIGINT,"
        " unit_source_value STRING, value_source_value STRING",
    ),
    "observation": TableSchema(
        useful="observation_id BIGINT, person_id BIGINT, observation_concept_id BIGINT,"
        " observation_date STRING, observation_type_concept_id BIGINT, value_as_string STRING,"
        " value_as_concept_id BIGINT, unit_concept_id BIGINT, visit_occurrence_id BIGINT",
        other="observation_time STRING, value_as_number DOUBLE, qualifier_concept_id BIGINT,"
        " provider_id BIGINT, observation_source_value STRING,"
        " observation_source_concept_id BIGINT, unit_source_value STRING,"
        " qualifier_source_value STRING",
    ),
    "device_exposure": TableSchema(
        useful="device_exposure_id BIGINT, person_id BIGINT, device_concept_id BIGINT,"
        " drug_exposure_start_date STRING, device_type_concept_id BIGINT",
        other="drug_exposure_end_date STRING, drug_exposure_start_datetime STRING,"
        " drug_exposure_end_datetime STRING",
    ),
    "goldstandard": TableSchema(useful="person_id BIGINT, status INT"),
    "concept": TableSchema(
        useful="concept_id BIGINT, concept_name STRING, domain_id STRING, vocabulary_id STRING,"
        " concept_code STRING, allow_list STRING",
    ),
}

EVENT_TABLES = {
    "visit_occurrence": EventColumns(
        "visit_occurrence_id", "visit_concept_id", "visit_start_date"
    ),
    "condition_occurrence": EventColumns(
        "condition_occurrence_id", "condition_concept_id", "condition_start_date"
    ),
    "procedure_occurrence": EventColumns(
        "procedure_occurrence_id", "procedure_concept_id", "procedure_date"
    ),
    "drug_exposure": EventColumns(
        "drug_exposure_id", "drug_concept_id", "drug_exposure_start_date"
    ),
    "measurement": EventColumns(
        "measurement_id", "measurement_concept_id", "measurement_date"
    ),
    "observation": EventColumns(
        "observation_id", "observation_concept_id", "observation_date"
    ),
    "device_exposure": EventColumns(
        "device_exposure_id", "device_concept_id", "drug_exposure_start_date"
    ),
}
# These tables contain only identifiers, codes, dates and numbers, so they have no multiline values.
SINGLE_LINE_TABLES = (
    "person",
    "observation_period",
    "visit_occurrence",
    "condition_occurrence",
    "procedure_occurrence",
    "measurement",
    "device_exposure",
    "death",
    "goldstandard",
)
LABEL_TABLES = ("death", "goldstandard")
PATIENT_TABLES = ("person", "observation_period", *EVENT_TABLES, *LABEL_TABLES)


def get_default_catalogue(all_columns: bool = False) -> dict[str, list[str]]:
    """Return the default columns to load per table, or every column if ``all_columns`` is set."""
    return {
        name: list(schema.types) if all_columns else schema.useful_columns
        for name, schema in TABLE_SCHEMAS.items()
    }


def read_catalogue(
    spark: SparkSession, path: str, all_columns: bool = False
) -> dict[str, list[str]]:
    """Read the columns to load from a site-specific CSV with columns TabNam, ColNam and Useful."""
    entries = spark.read.csv(path, header=True)
    if not all_columns:
        entries = entries.where("upper(Useful) = 'TRUE'")
    catalogue: dict[str, list[str]] = {}
    for table, column in entries.select("TabNam", "ColNam").collect():
        catalogue.setdefault(table, []).append(column.lower())
    return catalogue
