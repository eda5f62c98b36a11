"""Edge-case variants of a data directory. All modifications are synthetic and for testing only."""

import math
import random
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from brickyield.schemas import TABLES

HOT_ID = "00000000-0000-4000-8000-0000000000ff"
HOT_RUN = datetime(2025, 3, 30, 2, 30, 15, 250_000)
_FILES_PER_TABLE = 3

Rows = list[dict]


def write_empty_tables(source: Path, target: Path) -> None:
    """Write an empty copy of each source table, preserving its schema."""
    _copy_tables(source, target, lambda name, rows: [])


def write_edge_case_tables(source: Path, target: Path) -> None:
    """Write shuffled table copies with hot keys, non-finite values and runs out of `seq` order."""
    rng = random.Random(7)
    hot_code = pq.read_table(source / "dim_location.parquet")["code_insee"][0].as_py()

    def inject_edge_cases(name: str, rows: Rows) -> Rows:
        rng.shuffle(rows)
        sample_size = len(rows) // 3
        first_row = dict(rows[0])
        if name in ("listings", "risk_feed", "fact_listings"):
            for row in rows[:sample_size]:
                row["code_insee"] = hot_code
        if name in ("listings", "risk_feed", "rate_feed", "rate_pages"):
            for row in rng.sample(rows, sample_size):
                row["run_ts"] = HOT_RUN
        if name == "listings":
            for row in rng.sample(rows, sample_size):
                row["id"] = rng.choice([HOT_ID, HOT_ID.upper()])
            for row in rows[: sample_size // 2]:
                row.update(
                    surface=rng.choice([49, 50, 51]), nb_pieces=2, description="Studio"
                )
            _inject_special_values(rows, "price", rng)
        if name == "fact_listings":
            for row in rng.sample(rows, sample_size):
                row.update(rentabilite_brute=5.0, property_id=first_row["property_id"])
            _inject_special_values(rows, "prix_acquisition", rng)
            _inject_special_values(rows, "loyer_estime", rng)
        if name == "topic_messages":
            for row in rng.sample(rows, sample_size):
                row["sent_at"] = first_row["sent_at"]
        return rows

    _copy_tables(source, target, inject_edge_cases)


def _inject_special_values(rows: Rows, column: str, rng: random.Random) -> None:
    for value in (math.nan, math.inf, -math.inf, -0.0, None):
        rng.choice(rows)[column] = value


def _copy_tables(
    source: Path, target: Path, transform: Callable[[str, Rows], Rows]
) -> None:
    for name in sorted(TABLES):
        path = source / f"{name}.parquet"
        if not path.exists():
            continue
        table = pq.read_table(path)
        rows = transform(name, table.to_pylist())
        (target / path.name).mkdir()
        for part in range(_FILES_PER_TABLE):
            part_table = pa.Table.from_pylist(
                rows[part::_FILES_PER_TABLE], table.schema
            )
            pq.write_table(part_table, target / path.name / f"part-{part}.parquet")
