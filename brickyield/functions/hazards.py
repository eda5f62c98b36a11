"""Column expressions for commune risks and hazard service entries."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exists, lit, regexp_extract

from brickyield.functions.numbers import clamp
from brickyield.schemas import HAZARD_DEFAULTS

# The hazard service's labels for flood and industrial risk.
FLOOD_LABEL = "Inondation"
INDUSTRIAL_LABEL = "Industriel"

MAX_SEISMIC_LEVEL = 5

_LEADING_INTEGER = r"(?U)\A\s*([+-]?[0-9]+)(\s|\z)"


def risk_columns_with_defaults() -> dict[str, Column]:
    """Return a `withColumns` mapping that fills nulls in the three risk columns with 'no risk'."""
    return {
        name: coalesce(name, lit(default)) for name, default in HAZARD_DEFAULTS.items()
    }


def contains_hazard(entries: Column, label: str) -> Column:
    """Check whether any entry matches the label exactly."""
    labels = entries["libelle_risque_long"]
    return exists(labels, lambda x: x.try_cast("string").eqNullSafe(label))


def parse_seismic_level(text: Column) -> Column:
    """Parse the leading integer token of e.g. '2 (faible)', clamped to 0-5; default to 0."""
    level = regexp_extract(text, _LEADING_INTEGER, 1).try_cast("double")
    return clamp(coalesce(level, lit(0.0)), 0, MAX_SEISMIC_LEVEL).cast("int")
