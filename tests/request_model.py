"""A one-request-at-a-time model of the rent, return and pay services.

Plain Python over rows fetched with DuckDB; each request sees every earlier
one. The Spark jobs must produce the same outcomes.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from tests.oracle import duck

CAP = 3


def _round_amount(x: float) -> Decimal | None:
    try:
        d = Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except (InvalidOperation, ValueError):
        return None
    return d if d.is_finite() else None


class Model:
    def __init__(self, rentals, max_rental_id, max_payment_id, inventory, renters, staff):
        # rentals: rental_id -> [inventory_id, customer_id, return_date]
        self.rentals = {r[0]: [r[1], r[2], r[3]] for r in rentals}
        self.copy_open: dict[int, int] = {}
        self.cust_open: dict[int, int] = {}
        for inv, cust, ret in self.rentals.values():
            if ret is None:
                self.copy_open[inv] = self.copy_open.get(inv, 0) + 1
                self.cust_open[cust] = self.cust_open.get(cust, 0) + 1
        self.next_rental = max_rental_id
        self.next_payment = max_payment_id
        self.inventory, self.renters, self.staff = inventory, renters, staff

    def rent(self, ts, customer, inventory, staff):
        if customer is None or inventory is None or staff is None:
            return "INVALID_REQUEST", None
        if inventory not in self.inventory:
            return "INVENTORY_NOT_FOUND", None
        if self.copy_open.get(inventory, 0) > 0:
            return "ALREADY_RENTED", None
        if self.cust_open.get(customer, 0) >= CAP:
            return "LIMIT_EXCEEDED", None
        if customer not in self.renters or staff not in self.staff:
            return "FK_VIOLATION", None
        self.next_rental += 1
        self.rentals[self.next_rental] = [inventory, customer, None]
        self.copy_open[inventory] = self.copy_open.get(inventory, 0) + 1
        self.cust_open[customer] = self.cust_open.get(customer, 0) + 1
        return "CREATED", self.next_rental

    def return_(self, ts, rental_id):
        if rental_id is None:
            return "INVALID_REQUEST", None
        r = self.rentals.get(rental_id)
        if r is None:
            return "RENTAL_NOT_FOUND", None
        if r[2] is not None:
            return "ALREADY_RETURNED", r[2]
        r[2] = ts
        self.copy_open[r[0]] -= 1
        self.cust_open[r[1]] -= 1
        return "RETURNED", ts

    def pay(self, customer, staff, rental_id, amount):
        if customer is None or staff is None or amount is None:
            return "INVALID_REQUEST", None, None
        if rental_id is not None:
            r = self.rentals.get(rental_id)
            if r is None:
                return "RENTAL_NOT_FOUND", None, None
            if r[1] != customer:
                return "WRONG_CUSTOMER", None, None
        amt = _round_amount(amount)
        if amt is None or abs(amt) >= 1000:
            return "AMOUNT_OUT_OF_RANGE", None, None
        if customer not in self.renters or staff not in self.staff:
            return "FK_VIOLATION", None, None
        self.next_payment += 1
        return "CREATED", self.next_payment, amt


def load_model(folder: str) -> tuple[Model, list[tuple]]:
    con = duck(folder)
    current = con.sql(
        "SELECT rental_id, inventory_id, customer_id, return_date FROM (SELECT *, row_number() "
        "OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS k FROM rental) WHERE k = 1"
    ).fetchall()
    max_rental = con.sql("SELECT MAX(rental_id) FROM rental").fetchall()[0][0]
    max_payment = con.sql("SELECT MAX(payment_id) FROM payment").fetchall()[0][0]
    inventory = {r[0] for r in con.sql("SELECT inventory_id FROM inventory").fetchall()}
    renters = {r[0] for r in con.sql("SELECT customer_id FROM renter").fetchall()}
    staff = {r[0] for r in con.sql("SELECT staff_id FROM staff").fetchall()}
    requests = con.sql(
        "SELECT DISTINCT request_id, ts, kind, customer_id, inventory_id, staff_id, rental_id, amount "
        "FROM rental_request"
    ).fetchall()
    return Model(current, max_rental, max_payment, inventory, renters, staff), requests


def run_stream_model(model: Model, requests: list[tuple]) -> dict[int, tuple]:
    """Apply requests in request_id order; request_id -> (kind, status, rental_id, payment_id)."""
    out = {}
    for rid, ts, kind, cust, inv, staff, rental_id, amount in sorted(requests, key=lambda r: r[0]):
        if rid in out:
            continue
        if kind == "rent":
            status, new_id = model.rent(ts, cust, inv, staff)
            out[rid] = (kind, status, new_id, None)
        elif kind == "return":
            status, _ = model.return_(ts, rental_id)
            out[rid] = (kind, status, rental_id, None)
        elif kind == "pay":
            status, pid, _ = model.pay(cust, staff, rental_id, amount)
            out[rid] = (kind, status, None, pid)
        else:
            out[rid] = (kind, "INVALID_KIND", None, None)
    return out


def run_rent_batch_model(model: Model, requests: list[tuple]) -> dict[int, tuple]:
    """Rent requests alone in (ts, request_id) order; request_id -> (status, rental_id)."""
    rents = [r for r in requests if r[2] == "rent"]
    out = {}
    for rid, ts, _, cust, inv, staff, _, _ in sorted(rents, key=lambda r: (r[1], r[0])):
        out[rid] = model.rent(ts, cust, inv, staff)
    return out
