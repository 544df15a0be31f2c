"""Deterministic train/test split shared by the supervised models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hold out every fifth id, so a title stays in the same split as the catalogue grows.
_HOLDOUT_MODULUS = 5


def split(is_labelled: str, default_split: str) -> Column:
    """Assign ``train`` or ``test`` to titles matching the SQL condition, else ``default_split``."""
    split_expr = f"if(anime_id % {_HOLDOUT_MODULUS} = 0, 'test', 'train')"
    return F.expr(f"if({is_labelled}, {split_expr}, '{default_split}') AS split")
