"""File formats, column definitions, and the five feeds whose format and schema are agreed with their producers."""

from dataclasses import dataclass
from typing import NamedTuple

DIALECTS = ("quoted", "raw", "backslash")
DELIMITERS = (";", ",", "|", "\t")
ENCODINGS = ("utf8", "latin1")
DEFAULT_TEXT_WIDTH = 255

# Dialect used by each database's native bulk loader. All other engines use the quoted dialect.
ENGINE_DIALECTS = {"sqlserver": "raw", "mysql": "backslash", "mariadb": "backslash"}
ENGINES_WITHOUT_SCHEMAS = ("mysql", "mariadb")


def text_type(width: int | None = DEFAULT_TEXT_WIDTH) -> str:
    """Return the declared type of a landing column: ``varchar(width)``, or unbounded ``text`` if width is None."""
    return "text" if width is None else f"varchar({width})"


class Column(NamedTuple):
    """A table column with its declared type."""

    name: str
    data_type: str = text_type()


@dataclass(frozen=True)
class Format:
    """Options for parsing a delimited file into records and fields."""

    delimiter: str = ";"
    dialect: str = "quoted"
    encoding: str = "utf8"

    def __post_init__(self) -> None:
        for value, allowed in (
            (self.delimiter, DELIMITERS),
            (self.dialect, DIALECTS),
            (self.encoding, ENCODINGS),
        ):
            if value not in allowed:
                raise ValueError(f"{value!r} is not one of {allowed}")


@dataclass(frozen=True)
class Feed:
    """A recurring data feed with its file format and schema."""

    name: str
    format: Format
    columns: tuple[Column, ...]

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]


def text_columns(*names: str) -> tuple[Column, ...]:
    """Create landing columns with the default text width."""
    return tuple(Column(name) for name in names)


RIDES = Feed(
    "rides",
    Format(","),
    text_columns(
        "ride_id",
        "member_id",
        "office_code",
        "pickup_at",
        "dropoff_at",
        "passengers",
        "distance_km",
        "payment_type",
        "fare",
        "tip",
        "prepaid",
        "remark",
    ),
)
MEMBERS = Feed(
    "members",
    Format(";"),
    text_columns(
        "member_id",
        "full_name",
        "email",
        "phone",
        "address",
        "city",
        "segment",
        "birth_date",
        "updated_at",
    ),
)
PAYMENTS = Feed(
    "payments",
    Format(";"),
    (
        Column("payment_id", "bigint"),
        Column("ride_id", "bigint"),
        Column("amount", "decimal(12,2)"),
        Column("currency", "varchar(3)"),
        Column("paid_at", "timestamp"),
        Column("due_on", "date"),
        Column("settled", "boolean"),
    ),
)
PRODUCTS = Feed(
    "products",
    Format("|", "raw"),
    text_columns("sku", "title", "category", "size_label", "price", "shelf"),
)
TICKETS = Feed(
    "tickets",
    Format("\t", "backslash"),
    text_columns("ticket_id", "member_id", "opened_at", "channel", "subject", "body"),
)
FEEDS = (RIDES, MEMBERS, PAYMENTS, PRODUCTS, TICKETS)
LANDED_FEEDS = (RIDES, MEMBERS)
