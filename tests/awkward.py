"""A small extract covering data quality edge cases. All persons, events and texts are synthetic.

The data is skewed: one person has a third of all events, some have none, and one has no features.
"""

from __future__ import annotations

import math
import random

from wardlens.sources.catalogue import EVENT_TABLES, TABLE_SCHEMAS

N_PERSONS = 160
N_VISITS = 120
SKEWED_PERSON_ID = 1
FEATURELESS_PERSON_ID = -7

DATES = [f"{year}-03-04" for year in range(2016, 2023)] * 3
DATES += [
    None,
    "",
    " 2019-01-01",
    "03/04/2019",
    "unknown",
    "19",
    "0000-00-00",
    "9999-12-31",
]
DATES += ["2018", "2020-02-30 10:00:00", "+201-01-01", "٢٠١٩-01-01", "201\n"]
# Synthetic strings that are hard to round-trip through CSV.
TEXTS = [
    None,
    "",
    "null",
    " padded ",
    'say "no"',
    "a,b",
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "é😀",
]
NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -1.0,
    9999999.0,
    1e-7,
    0.5,
    1.5,
    2.5,
]
CONCEPTS = [None, 0, -3, 7, 8, 9, 10, 11, 100, 1950, 2**40]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(5)
    tables = {name: _make_events(name, rng) for name in EVENT_TABLES}
    person_ids = range(-2, N_PERSONS + 5)
    statuses = [0, 0, 0, 1, 1, 2, -1, None]

    def make_outcome_rows(count: int, column: str, values: list) -> list[dict]:
        return [
            {"person_id": rng.choice(person_ids), column: rng.choice(values)}
            for _ in range(count)
        ]

    persons = [_make_person(person_id, rng) for person_id in range(N_PERSONS)]
    return tables | {
        "person": [{"person_id": FEATURELESS_PERSON_ID}, *persons],
        "goldstandard": make_outcome_rows(260, "status", statuses),
        "death": make_outcome_rows(70, "death_date", DATES),
        "concept": _concepts(),
        "class_matrix": _make_class_matrix(rng),
    }


def _make_person(person_id: int, rng: random.Random) -> dict:
    return {
        "person_id": person_id,
        "year_of_birth": rng.choice([None, 1900, 1950, 1980]),
        "month_of_birth": rng.choice([None, 1, 12]),
        "day_of_birth": rng.choice([None, 5]),
        "gender_concept_id": rng.choice([None, 0, 7, 8]),
        "race_concept_id": rng.choice([None, 0, 9, 100, 100, 100, 100, 100, 100, 100]),
        "ethnicity_concept_id": rng.choice([None, 7]),
        "location_id": rng.choice([None, 1, 2, 3]),
        "gender_source_value": rng.choice(["F", "f", " F", "", None]),
    }


def _make_events(table_name: str, rng: random.Random) -> list[dict]:
    columns, rows = EVENT_TABLES[table_name], []
    values_by_type = {
        "STRING": TEXTS,
        "DOUBLE": NUMBERS,
        "INT": [None, 1],
        "BIGINT": [None, 0, 7, 8],
    }
    for row_id in range(N_VISITS if table_name == "visit_occurrence" else 2400):
        row = {
            column: rng.choice(values_by_type[dtype])
            for column, dtype in TABLE_SCHEMAS[table_name].types.items()
        }
        random_person_id = rng.choice([None, 5000, *range(N_PERSONS - 10)])
        row["person_id"] = SKEWED_PERSON_ID if row_id % 3 == 0 else random_person_id
        row["visit_occurrence_id"] = rng.choice([None, 9000, *range(N_VISITS)])
        row[columns.row_id] = row_id
        row[columns.concept] = rng.choice(CONCEPTS) if row_id % 40 else 3000 + row_id
        row[columns.date] = rng.choice(DATES)
        rows += [row] * rng.choice([1] * 8 + [2, 3])
    return rows


def _concepts() -> list[dict]:
    rows = [
        (0, "Unmapped", "metadata", "None", None),
        (7, "Knee  Répair ", "procedure", "A", "observation_concept_id"),
        (8, " knee RÉPAIR", "procedure", "B", "visit_concept_id"),
        (9, "knee répair", "procedure", None, "race_concept_id"),
        (10, "knee repair", "procedure", "B", "Observation_concept_id"),
        (11, 'Line one,\n"line two" \\', "condition", "A", "drug_concept_id "),
        (100, None, "procedure", "A", "observation_concept_id"),
        (1950, "Not a year", "Procedure", "A", None),
        (3040, "  ", "procedure", "A", None),
        (3080, "", "procedure", "B", None),
        (3120, "Same vocabulary", "procedure", "A", None),
        (3160, "same vocabulary", "procedure", "A", None),
    ]
    columns = ("concept_id", "concept_name", "domain_id", "vocabulary_id", "allow_list")
    return [dict(zip(columns, row)) for row in rows]


def _make_class_matrix(rng: random.Random) -> list[dict]:
    values = [0.0, 0.0, -0.0, 0.5, 1.0, -2.0]
    vectors = [[rng.choice(values) for _ in range(48)] for _ in range(90)]
    duplicate, tail = vectors[0], vectors[1][1:]
    vectors += (
        [duplicate] * 45 + [[4 * value for value in duplicate]] * 3 + [[0.0] * 48] * 4
    )
    vectors += [[], tail, [1.0, 1.0, *tail]] * 2
    vectors += [[head, *tail] for head in (None, math.nan, math.inf)] * 2
    return [
        {
            "row_id": 1000 - i,
            "folder": rng.choice(["train"] * 7 + ["test"] * 3 + ["Train"]),
            "class_file": rng.choice(["alive"] * 6 + ["death"] * 4 + ["death "]),
            "features": vector,
        }
        for i, vector in enumerate(vectors)
    ]
