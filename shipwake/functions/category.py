"""Ship categories from the AIS ship-and-cargo type code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# AIS type codes per category: 30 fishing; 31, 32, 52 tug; 36, 37 yacht;
# 60-69 passenger; 70-79 cargo; 80-89 tanker; any other code "other".
CATEGORIES = ["fishing", "tug", "yacht", "passenger", "cargo", "tanker", "other", "unknown"]


def ship_category(type_code: Column) -> Column:
    """Category of a type code; null code (no type report) gives 'unknown'."""
    return (F.when(type_code.isNull(), F.lit("unknown"))
            .when(type_code == 30, F.lit("fishing"))
            .when(type_code.isin(31, 32, 52), F.lit("tug"))
            .when(type_code.isin(36, 37), F.lit("yacht"))
            .when(type_code.between(60, 69), F.lit("passenger"))
            .when(type_code.between(70, 79), F.lit("cargo"))
            .when(type_code.between(80, 89), F.lit("tanker"))
            .otherwise(F.lit("other")))
