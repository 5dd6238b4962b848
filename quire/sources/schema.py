"""Declared schema of the book-shop database.

Each raw export is read with the schema declared here, never an inferred one.
The rules (required columns, keys, widths, defaults, references) are the shop
database's constraints; the integrity operators and the loads enforce them as
set-based Spark jobs, because Parquet tables do not enforce constraints.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

# Spark DDL of each raw table, in the column order of the exports.
RAW_DDL: dict[str, str] = {
    "publishers": "name string, email string, address string, phone string",
    "books": (
        "id bigint, title string, author string, genre string, price decimal(8,2), "
        "stock int, isbn string, publisher string"
    ),
    "buyers": (
        "id bigint, name string, email string, address string, phone string, "
        "account_creation_date string"
    ),
    "buyer_profiles": (
        "buyer_id bigint, date_of_birth date, gender string, preferred_genre string, "
        "loyalty_points int"
    ),
    "book_orders": (
        "id bigint, buyer_id bigint, order_date timestamp_ntz, total_amount decimal(18,0), "
        "status string"
    ),
    "order_lines": "id bigint, order_id bigint, book_id bigint, quantity int, subtotal int",
    "payments": (
        "id bigint, order_id bigint, book_id bigint, payment_method string, "
        "payment_date timestamp_ntz, payment_amount int"
    ),
    "reviews": (
        "id bigint, buyer_id bigint, book_id bigint, rating int, review_text string, "
        "review_date date"
    ),
    "editions": "edition_id int, book_id bigint, published_year int, edition_info string",
    "promotions": (
        "book_id bigint, publisher_name string, buyer_id bigint, promotion_date timestamp_ntz"
    ),
}

# Dependency order: every table comes after the tables it refers to.
LOAD_ORDER: tuple[str, ...] = (
    "publishers",
    "buyers",
    "books",
    "buyer_profiles",
    "book_orders",
    "order_lines",
    "payments",
    "reviews",
    "editions",
    "promotions",
)

TABLE_NAMES: tuple[str, ...] = LOAD_ORDER

# The default book of payments and reviews.
DEFAULT_BOOK_ID = 3
# The default rating of a review.
DEFAULT_RATING = 5
# The default stock of a newly inserted book whose stock is omitted.
DEFAULT_STOCK = 20
# Ratings allowed by the review check.
RATING_MIN, RATING_MAX = 0, 10
# Largest absolute price that fits decimal(6,2).
PRICE_LIMIT = "9999.99"
# Width of text columns without an explicit one.
DEFAULT_WIDTH = 255


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``child.column`` to ``parent.parent_column``.

    ``folded`` references compare text after folding (lower case, trailing
    spaces removed), as the shop database's case-insensitive collation did.
    """

    child: str
    column: str
    parent: str
    parent_column: str
    folded: bool = False


@dataclass(frozen=True)
class TableSpec:
    """Rules of one table of the shop schema."""

    name: str
    key: tuple[str, ...] = ()
    key_folded: bool = False
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    # Types the database stores where they are narrower than the export's.
    stored: dict[str, str] = field(default_factory=dict)
    # Table checks by name: "rating_range" is the reviews' 0-to-10 rule.
    checks: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return RAW_DDL[self.name]

    def stored_type(self, column: str) -> str:
        return self.stored.get(column, dict(self.fields)[column])

    @property
    def fields(self) -> list[tuple[str, str]]:
        """(column, type) pairs of the declared DDL."""
        parts = re.split(r",(?![^(]*\))", self.ddl)
        return [tuple(p.strip().split(" ", 1)) for p in parts]

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def text_columns(self) -> list[str]:
        return [name for name, kind in self.fields if kind == "string"]

    def width(self, column: str) -> int:
        return self.widths.get(column, DEFAULT_WIDTH)


SPECS: dict[str, TableSpec] = {
    "publishers": TableSpec(
        "publishers",
        key=("name",),
        key_folded=True,
        required=("name", "email", "address", "phone"),
    ),
    "books": TableSpec(
        "books",
        key=("id",),
        required=("id", "title", "author", "price", "publisher"),
        defaults={"stock": DEFAULT_STOCK},
        stored={"price": "decimal(6,2)"},
        unique=("title", "isbn"),
    ),
    "buyers": TableSpec(
        "buyers",
        key=("id",),
        required=("id", "name", "address", "account_creation_date"),
    ),
    "buyer_profiles": TableSpec(
        "buyer_profiles",
        key=("buyer_id",),
        required=("buyer_id",),
        widths={"gender": 10, "preferred_genre": 30},
    ),
    "book_orders": TableSpec(
        "book_orders",
        key=("id",),
        required=("id", "buyer_id", "order_date", "total_amount"),
    ),
    "order_lines": TableSpec(
        "order_lines",
        key=("id",),
        required=("id", "order_id", "book_id", "quantity", "subtotal"),
    ),
    "payments": TableSpec(
        "payments",
        key=("id",),
        required=("id", "order_id", "payment_method", "payment_amount"),
        defaults={"book_id": DEFAULT_BOOK_ID},
    ),
    "reviews": TableSpec(
        "reviews",
        key=("id",),
        required=("id", "buyer_id"),
        defaults={"book_id": DEFAULT_BOOK_ID, "rating": DEFAULT_RATING},
        checks=("rating_range",),
    ),
    "editions": TableSpec(
        "editions",
        key=("edition_id", "book_id"),
        required=("edition_id", "book_id"),
        widths={"edition_info": 100},
    ),
    "promotions": TableSpec("promotions"),
}

# The thirteen references of the schema.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("books", "publisher", "publishers", "name", folded=True),
    ForeignKey("promotions", "publisher_name", "publishers", "name", folded=True),
    ForeignKey("buyer_profiles", "buyer_id", "buyers", "id"),
    ForeignKey("book_orders", "buyer_id", "buyers", "id"),
    ForeignKey("reviews", "buyer_id", "buyers", "id"),
    ForeignKey("promotions", "buyer_id", "buyers", "id"),
    ForeignKey("order_lines", "order_id", "book_orders", "id"),
    ForeignKey("payments", "order_id", "book_orders", "id"),
    ForeignKey("order_lines", "book_id", "books", "id"),
    ForeignKey("payments", "book_id", "books", "id"),
    ForeignKey("reviews", "book_id", "books", "id"),
    ForeignKey("editions", "book_id", "books", "id"),
    ForeignKey("promotions", "book_id", "books", "id"),
)


def references_from(child: str) -> list[ForeignKey]:
    """The references declared on ``child``."""
    return [fk for fk in FOREIGN_KEYS if fk.child == child]


# A narrower variant of books and reviews: short text widths, whole-unit
# prices and a shorter review text.
NARROW_SPECS: dict[str, TableSpec] = {
    "books": TableSpec(
        "books",
        key=("id",),
        required=("id", "title", "author", "price", "publisher"),
        widths={"title": 45, "author": 35, "genre": 35, "isbn": 6, "publisher": 45},
        defaults={"stock": DEFAULT_STOCK},
        stored={"price": "decimal(18,0)"},
        unique=("title", "isbn"),
    ),
    "reviews": TableSpec(
        "reviews",
        key=("id",),
        required=("id", "buyer_id"),
        widths={"review_text": 50},
        defaults={"book_id": DEFAULT_BOOK_ID, "rating": DEFAULT_RATING},
        checks=("rating_range",),
    ),
}

# The narrow variant keeps one reference: reviews to books.
NARROW_FOREIGN_KEYS: tuple[ForeignKey, ...] = (ForeignKey("reviews", "book_id", "books", "id"),)
