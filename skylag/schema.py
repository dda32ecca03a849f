"""Declared schemas of the flight table and of the delivered text feed.

The flight table has 17 nullable columns. Delivered files use the source
(Portuguese) column names; the pairs below map one naming onto the other.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The flight columns in table order: (English name, source name, Spark type).
FLIGHT_COLUMNS: list[tuple[str, str, T.DataType]] = [
    ("flight_year", "Ano", T.LongType()),
    ("flight_month", "Mes", T.LongType()),
    ("day_of_week", "DiaSemana", T.LongType()),
    ("carrier", "Companhia", T.StringType()),
    ("operating_carrier", "CompanhiaOperacional", T.StringType()),
    ("origin", "Origem", T.StringType()),
    ("origin_city", "CidadeOrigem", T.StringType()),
    ("dest", "Destino", T.StringType()),
    ("dep_block", "HorarioBloqueado", T.StringType()),
    ("taxi_out", "TempoTaxiOut", T.DoubleType()),
    ("taxi_in", "TempoTaxiIn", T.DoubleType()),
    ("dep_delay", "AtrasoPartida", T.DoubleType()),
    ("dep_delay_minutes", "AtrasoPartidaMinutos", T.DoubleType()),
    ("arr_delay", "AtrasoChegada", T.DoubleType()),
    ("arr_delay_minutes", "AtrasoChegadaMinutos", T.DoubleType()),
    ("cancelled", "Cancelado", T.BooleanType()),
    ("diverted", "Desviado", T.BooleanType()),
]

FLIGHT_NAMES: list[str] = [name for name, _, _ in FLIGHT_COLUMNS]
SOURCE_NAMES: list[str] = [src for _, src, _ in FLIGHT_COLUMNS]

# The only flight column a dataset may lack; it then loads as NULL.
OPTIONAL_COLUMNS = frozenset({"operating_carrier"})

FLIGHT_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, _, dtype in FLIGHT_COLUMNS]
)

# Delivered feed lines: bookkeeping columns, then every flight value as text.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("delivered_at", T.TimestampNTZType(), True),
        T.StructField("file_name", T.StringType(), True),
    ]
    + [T.StructField(src, T.StringType(), True) for src in SOURCE_NAMES]
)

ROUTE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("session_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampNTZType(), True),
        T.StructField("origem", T.StringType(), True),
        T.StructField("destino", T.StringType(), True),
        T.StructField("data", T.StringType(), True),
    ]
)

AIRPORT_SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.LongType(), True),
        T.StructField("session_id", T.LongType(), True),
        T.StructField("searched_at", T.TimestampNTZType(), True),
        T.StructField("field", T.StringType(), True),
        T.StructField("term", T.StringType(), True),
    ]
)

COLUMN_DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("source_name", T.StringType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("data_type", T.StringType(), True),
        T.StructField("stat_type", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
    ]
)
