"""Declared schemas of every table the library reads.

Tables are always read with these schemas (no inference), so a file with a drifting
physical type fails loudly instead of silently changing a query's result type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT = DecimalType(12, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MEAL_TABLES: dict[str, StructType] = {
    "people": _schema(
        ("pid", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("email", StringType()),
    ),
    "athletes": _schema(
        ("pid", LongType()),
        ("birthdate", DateType()),
        ("height_inches", IntegerType()),
        ("weight_pounds", IntegerType()),
        ("gender", StringType()),
    ),
    "teams": _schema(("tid", LongType()), ("sport", StringType()), ("name", StringType())),
    "sport_positions": _schema(("sport_name", StringType()), ("positions_name", StringType())),
    "roster": _schema(("athlete_pid", LongType()), ("tid", LongType()), ("position", StringType())),
    "ratios": _schema(
        ("position", StringType()),
        ("sport", StringType()),
        ("hours_before_game", IntegerType()),
        ("carbs_multiplier", AMOUNT),
        ("protein_multiplier", AMOUNT),
        ("fat_multiplier", AMOUNT),
    ),
    "ingredients": _schema(
        ("iid", LongType()),
        ("name", StringType()),
        ("base_serving_size", AMOUNT),
        ("base_serving_unit", StringType()),
        ("calories", IntegerType()),
        ("carb_grams", AMOUNT),
        ("protein_grams", AMOUNT),
        ("fat_grams", AMOUNT),
    ),
    "meals": _schema(("mid", LongType()), ("name", StringType())),
    "ingredients_in_meals": _schema(
        ("iid", LongType()), ("mid", LongType()), ("number_of_servings", AMOUNT)
    ),
    "addresses": _schema(
        ("aid", LongType()),
        ("address", StringType()),
        ("address2", StringType()),
        ("city", StringType()),
        ("state", StringType()),
        ("zip_code", StringType()),
    ),
    "deliveries": _schema(
        ("did", LongType()),
        ("event_time", TimestampNTZType()),
        ("order_tid", LongType()),
        ("order_placed_by_pid", LongType()),
        ("order_placed_at", TimestampNTZType()),
        ("num_generic_meals", IntegerType()),
        ("hours_before_game", IntegerType()),
        ("contact_pid", LongType()),
        ("address_aid", LongType()),
    ),
    "selections": _schema(
        ("athlete_pid", LongType()),
        ("did", LongType()),
        ("mid", LongType()),
        ("made_at", TimestampNTZType()),
    ),
}

SALES_TABLES: dict[str, StructType] = {
    "region": _schema(("r_regionkey", IntegerType()), ("r_name", StringType())),
    "nation": _schema(
        ("n_nationkey", IntegerType()), ("n_name", StringType()), ("n_regionkey", IntegerType())
    ),
    "customer": _schema(
        ("c_custkey", LongType()),
        ("c_name", StringType()),
        ("c_nationkey", IntegerType()),
        ("c_acctbal", DoubleType()),
        ("c_mktsegment", StringType()),
    ),
    "supplier": _schema(
        ("s_suppkey", LongType()),
        ("s_name", StringType()),
        ("s_nationkey", IntegerType()),
        ("s_acctbal", DoubleType()),
    ),
    "part": _schema(
        ("p_partkey", LongType()),
        ("p_name", StringType()),
        ("p_brand", StringType()),
        ("p_type", StringType()),
        ("p_size", IntegerType()),
        ("p_retailprice", DoubleType()),
    ),
    "orders": _schema(
        ("o_orderkey", LongType()),
        ("o_custkey", LongType()),
        ("o_orderstatus", StringType()),
        ("o_totalprice", DoubleType()),
        ("o_orderdate", TimestampNTZType()),
        ("o_orderpriority", StringType()),
    ),
    "lineitem": _schema(
        ("l_orderkey", LongType()),
        ("l_partkey", LongType()),
        ("l_suppkey", LongType()),
        ("l_linenumber", IntegerType()),
        ("l_quantity", DoubleType()),
        ("l_extendedprice", DoubleType()),
        ("l_discount", DoubleType()),
        ("l_tax", DoubleType()),
        ("l_returnflag", StringType()),
        ("l_linestatus", StringType()),
        ("l_shipdate", TimestampNTZType()),
    ),
}

# What athletes set and need, and what meals are meant for.
NEED_TABLES: dict[str, StructType] = {
    "custom_meal_ingredients": _schema(
        ("athlete_pid", LongType()), ("did", LongType()), ("iid", LongType()), ("number_of_servings", AMOUNT)),
    "meal_timeframes": _schema(("hours_before_game", IntegerType()), ("mid", LongType())),
    "accommodative_meals": _schema(("mid", LongType()), ("accommodation", StringType())),
    "athlete_accommodations": _schema(("athlete_pid", LongType()), ("accommodation", StringType())),
}

TABLES: dict[str, StructType] = {**MEAL_TABLES, **NEED_TABLES, **SALES_TABLES}

# Declared integrity rules of the meal-delivery tables: primary keys, required columns,
# references (child column -> parent table and column) and value domains.
PRIMARY_KEYS: dict[str, list[str]] = {
    "people": ["pid"],
    "athletes": ["pid"],
    "teams": ["tid"],
    "sport_positions": ["sport_name", "positions_name"],
    "roster": ["athlete_pid", "tid"],
    "ratios": ["position", "sport", "hours_before_game"],
    "ingredients": ["iid"],
    "meals": ["mid"],
    "ingredients_in_meals": ["iid", "mid"],
    "addresses": ["aid"],
    "deliveries": ["did"],
    "selections": ["athlete_pid", "did"],
}

REQUIRED_COLUMNS: dict[str, list[str]] = {
    "people": ["first_name", "last_name", "email"],
    "athletes": ["birthdate", "height_inches", "weight_pounds", "gender"],
    "teams": ["name"],
    "roster": ["position"],
    "ratios": ["carbs_multiplier", "protein_multiplier", "fat_multiplier"],
    "ingredients": ["name", "base_serving_size", "base_serving_unit", "carb_grams",
                    "protein_grams", "fat_grams"],
    "meals": ["name"],
    "addresses": ["address", "city", "state", "zip_code"],
    "deliveries": ["event_time", "order_tid", "order_placed_by_pid", "order_placed_at",
                   "num_generic_meals", "hours_before_game", "contact_pid", "address_aid"],
    "selections": ["made_at"],
}

# (child table, child column, parent table, parent column)
REFERENCES: list[tuple[str, str, str, str]] = [
    ("athletes", "pid", "people", "pid"),
    ("roster", "athlete_pid", "athletes", "pid"),
    ("roster", "tid", "teams", "tid"),
    ("ingredients_in_meals", "iid", "ingredients", "iid"),
    ("ingredients_in_meals", "mid", "meals", "mid"),
    ("deliveries", "order_tid", "teams", "tid"),
    ("deliveries", "order_placed_by_pid", "people", "pid"),
    ("deliveries", "contact_pid", "people", "pid"),
    ("deliveries", "address_aid", "addresses", "aid"),
    ("selections", "athlete_pid", "athletes", "pid"),
    ("selections", "did", "deliveries", "did"),
    ("selections", "mid", "meals", "mid"),
]

# Allowed values of the enumerated columns.
GENDERS = ["male", "female"]
EAT_HOURS = list(range(-2, 7))
ZIP_CODE_MAX_LENGTH = 6
