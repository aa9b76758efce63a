"""Schemas, column mappings and dimension specs of the warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# End timestamp of an open (current) version.
OPEN = "9999-12-31 00:00:00"
OPEN_DAY = "9999-12-31"

# Operation result labels as the feed spells them: success and declined.
SUCCESS = "Успешно"
DECLINED = "Отказ"

FEED_SCHEMA = T.StructType(
    [
        T.StructField("trans_id", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("card", T.StringType()),
        T.StructField("oper_type", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("oper_result", T.StringType()),
        T.StructField("terminal", T.StringType()),
        T.StructField("terminal_type", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("account_valid_to", T.DateType()),
        T.StructField("client", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("patronymic", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("passport", T.StringType()),
        T.StructField("passport_valid_to", T.DateType()),
        T.StructField("phone", T.StringType()),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]
TEXT_COLUMNS = [f.name for f in FEED_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
# A blank cell in one of these columns rejects the whole file.
BLOCKING_COLUMNS = ["date", "amount", "account_valid_to", "date_of_birth", "passport_valid_to"]

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_ts", T.TimestampNTZType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("checksum", T.StringType()),
    ]
)

LANDED_WORKBOOKS_SCHEMA = T.StructType(
    [
        T.StructField("workbook_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_ts", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)

DISPUTES_SCHEMA = T.StructType(
    [
        T.StructField("dispute_id", T.LongType()),
        T.StructField("trans_id", T.StringType()),
        T.StructField("opened_ts", T.TimestampNTZType()),
        T.StructField("reason_code", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)

# Feed column -> fact column.
FACT_MAPPING = [
    ("trans_id", "trans_id"),
    ("date", "trans_date"),
    ("card", "card_num"),
    ("oper_type", "oper_type"),
    ("amount", "amt"),
    ("oper_result", "oper_result"),
    ("terminal", "terminal"),
]
FACT_COLUMNS = [c for _, c in FACT_MAPPING]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("trans_id", T.StringType()),
        T.StructField("trans_date", T.TimestampNTZType()),
        T.StructField("card_num", T.StringType()),
        T.StructField("oper_type", T.StringType()),
        T.StructField("amt", T.DecimalType(18, 2)),
        T.StructField("oper_result", T.StringType()),
        T.StructField("terminal", T.StringType()),
        T.StructField("trans_day", T.DateType()),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("fraud_dt", T.TimestampNTZType()),
        T.StructField("passport", T.StringType()),
        T.StructField("fio", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("fraud_type", T.StringType()),
        T.StructField("report_dt", T.TimestampNTZType()),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]


@dataclass(frozen=True)
class DimensionSpec:
    """A type 2 dimension: its feed mapping, business key and compared columns.

    ``mapping`` lists (feed column, dimension column) pairs in table order; the
    first dimension column is the business key.  ``tracked`` names the columns a
    staged row is compared on to decide whether it is a change; columns outside
    it are carried but a difference in them alone creates no version.
    """

    name: str
    mapping: tuple[tuple[str, str], ...]
    tracked: tuple[str, ...]
    types: tuple[tuple[str, T.DataType], ...]

    @property
    def key(self) -> str:
        return self.mapping[0][1]

    @property
    def columns(self) -> list[str]:
        return [c for _, c in self.mapping]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    def history_schema(self) -> T.StructType:
        fields = [T.StructField(c, t) for c, t in self.types]
        fields += [T.StructField("start_dt", T.TimestampNTZType()), T.StructField("end_dt", T.TimestampNTZType())]
        return T.StructType(fields)

    def with_tracked(self, tracked) -> "DimensionSpec":
        return DimensionSpec(self.name, self.mapping, tuple(tracked), self.types)


_S = T.StringType()
_D = T.DateType()

TERMINALS = DimensionSpec(
    "terminals",
    (("terminal", "terminal_id"), ("terminal_type", "terminal_type"), ("city", "terminal_city"), ("address", "terminal_adress")),
    ("terminal_id", "terminal_type", "terminal_city", "terminal_adress"),
    (("terminal_id", _S), ("terminal_type", _S), ("terminal_city", _S), ("terminal_adress", _S)),
)
CARDS = DimensionSpec(
    "cards",
    (("card", "card_num"), ("account", "account_num")),
    ("card_num", "account_num"),
    (("card_num", _S), ("account_num", _S)),
)
# The owner (client) is carried but not compared: an owner-only change makes no version.
ACCOUNTS = DimensionSpec(
    "accounts",
    (("account", "account_num"), ("account_valid_to", "valid_to"), ("client", "client")),
    ("account_num", "valid_to"),
    (("account_num", _S), ("valid_to", _D), ("client", _S)),
)
# The phone is carried but not compared: a phone-only change makes no version.
CLIENTS = DimensionSpec(
    "clients",
    (
        ("client", "client_id"),
        ("last_name", "last_name"),
        ("first_name", "first_name"),
        ("patronymic", "patronymic"),
        ("date_of_birth", "date_of_birth"),
        ("passport", "passport_num"),
        ("passport_valid_to", "passport_valid_to"),
        ("phone", "phone"),
    ),
    ("client_id", "last_name", "first_name", "patronymic", "date_of_birth", "passport_num", "passport_valid_to"),
    (
        ("client_id", _S),
        ("last_name", _S),
        ("first_name", _S),
        ("patronymic", _S),
        ("date_of_birth", _D),
        ("passport_num", _S),
        ("passport_valid_to", _D),
        ("phone", _S),
    ),
)

DIMENSIONS = {d.name: d for d in (TERMINALS, CARDS, ACCOUNTS, CLIENTS)}
HISTORY_TABLES = {"terminals": "terminal_hist", "cards": "card_hist", "accounts": "account_hist", "clients": "client_hist"}


def corrected(spec: DimensionSpec) -> DimensionSpec:
    """The same dimension with every column tracked (owner and phone included)."""
    return spec.with_tracked(spec.columns)
