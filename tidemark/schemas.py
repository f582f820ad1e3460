"""The booking business schema: column types, required columns, code lists and keys.

These are the rules the operational database enforced on insert; the load jobs
enforce them as data-quality checks instead (see ``tidemark.operators.quality``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

#: Longest text a business column may hold, in Unicode characters.
MAX_TEXT = 100
#: Allowed codes: gender M or F, passenger class Upper, Middle or Lower,
#: ticket category Standard, Premium or Deluxe.
GENDER_CODES = ("M", "F")
CLASS_CODES = ("U", "M", "L")
TICKET_CATEGORY_CODES = ("S", "P", "D")
#: Money columns are decimal(10,2) in the business schema.
MONEY = T.DecimalType(10, 2)


@dataclass(frozen=True)
class TableContract:
    """What the business schema demands of one table."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    required: tuple[str, ...]
    bounded_text: tuple[str, ...] = ()
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    money: tuple[str, ...] = ()
    parents: dict[str, str] = field(default_factory=dict)  # column -> parent table

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def business_types(self) -> dict[str, T.DataType]:
        types = dict(self.columns)
        for c in self.money:
            types[c] = MONEY
        return types


S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()

SHIP = TableContract(
    "ship",
    (("ship_id", L), ("ship_name", S), ("ship_capacity", I), ("ship_stars", I)),
    key=("ship_id",),
    required=("ship_id", "ship_name", "ship_capacity", "ship_stars"),
    bounded_text=("ship_name",),
)
PLACE = TableContract(
    "place",
    (("place_id", L), ("place_name", S), ("place_country", S)),
    key=("place_id",),
    required=("place_id", "place_name", "place_country"),
    bounded_text=("place_name", "place_country"),
)
CRUISE = TableContract(
    "cruise",
    (("cruise_id", L), ("cruise_name", S), ("cruise_category", S), ("departure_date", D),
     ("arrival_date", D), ("ship_id", L)),
    key=("cruise_id",),
    required=("cruise_id", "cruise_name", "cruise_category", "departure_date",
              "arrival_date", "ship_id"),
    bounded_text=("cruise_name", "cruise_category"),
    parents={"ship_id": "ship"},
)
PASSENGER = TableContract(
    "passenger",
    (("passenger_id", L), ("passenger_name", S), ("passenger_surname", S),
     ("passenger_country", S), ("passenger_age", I), ("passenger_gender", S),
     ("passenger_class", S)),
    key=("passenger_id",),
    required=("passenger_id", "passenger_name", "passenger_surname", "passenger_country",
              "passenger_age", "passenger_gender", "passenger_class"),
    bounded_text=("passenger_name", "passenger_surname", "passenger_country"),
    domains={"passenger_gender": GENDER_CODES, "passenger_class": CLASS_CODES},
)
TICKET = TableContract(
    "ticket",
    (("ticket_id", L), ("cruise_id", L), ("passenger_id", L),
     ("ticket_price", T.DecimalType(12, 2)), ("ticket_category", S), ("created_at", D)),
    key=("ticket_id",),
    required=("ticket_id", "ticket_price", "ticket_category", "created_at"),
    domains={"ticket_category": TICKET_CATEGORY_CODES},
    money=("ticket_price",),
    parents={"cruise_id": "cruise", "passenger_id": "passenger"},
)
CREW_MEMBER = TableContract(
    "crew_member",
    (("staff_id", L), ("staff_name", S), ("staff_surname", S), ("staff_age", I),
     ("staff_gender", S), ("staff_position", S), ("wage_per_hour", MONEY), ("daily_hours", I)),
    key=("staff_id",),
    required=("staff_id", "staff_name", "staff_surname", "staff_age", "staff_gender",
              "staff_position", "wage_per_hour", "daily_hours"),
    bounded_text=("staff_name", "staff_surname", "staff_position"),
    domains={"staff_gender": GENDER_CODES},
    money=("wage_per_hour",),
)
CRUISE_STOP = TableContract(
    "cruise_stop",
    (("cruise_id", L), ("place_id", L)),
    key=("cruise_id", "place_id"),
    required=("cruise_id", "place_id"),
    parents={"cruise_id": "cruise", "place_id": "place"},
)
CRUISE_CREW = TableContract(
    "cruise_crew",
    (("cruise_id", L), ("staff_id", L)),
    key=("cruise_id", "staff_id"),
    required=("cruise_id", "staff_id"),
    parents={"cruise_id": "cruise", "staff_id": "crew_member"},
)

#: Tables in load order: every parent comes before its children.
BOOKING_TABLES = (SHIP, PLACE, CRUISE, PASSENGER, TICKET, CREW_MEMBER, CRUISE_STOP, CRUISE_CREW)
CONTRACTS = {c.name: c for c in BOOKING_TABLES}
