"""Integrity rules of the rental schema, checked over whole tables.

Each check returns the offending keys with the rule they break instead of
aborting. References are counted for all tables at once, in tasks of a bounded
number of rows (see ``references``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.functions.expressions import micros
from rentflow.operators.rentals import current_rentals
from rentflow.schema import (
    FOREIGN_KEYS,
    NON_CASCADING,
    PRIMARY_KEYS,
    RATINGS,
    RENTAL_NATURAL_KEY,
    YEAR_MAX,
    YEAR_MIN,
    first_column,
    required_columns,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, column_name) for each required column holding NULL."""
    out = []
    for name, df in tables.items():
        cols = [c for c in required_columns(name) if c in df.columns]
        flagged = F.filter(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull()
        )
        out.append(
            df.select(
                F.lit(name).alias("table_name"),
                F.col(first_column(name)).cast("long").alias("key_value"),
                F.explode(flagged).alias("column_name"),
            )
        )
    return _union(out).distinct()


def _fits(c: str, precision: int, scale: int) -> F.Column:
    cast = F.col(c).try_cast(f"decimal({precision},{scale})")
    return cast.isNotNull() & (cast == F.col(c))


def check_domains(film: DataFrame, payment: DataFrame) -> DataFrame:
    """(table_name, key_value, column_name, value) for values outside their domains.

    Years must lie in 1901-2155, ratings in the enum (exact text), money must
    fit its decimal width. NULLs pass.
    """
    rules = [
        ("film", film, "release_year",
         ~F.col("release_year").between(YEAR_MIN, YEAR_MAX)),
        ("film", film, "rating", ~F.col("rating").isin(*RATINGS)),
        ("film", film, "rental_rate", ~_fits("rental_rate", 4, 2)),
        ("film", film, "replacement_cost", ~_fits("replacement_cost", 5, 2)),
        ("payment", payment, "amount", ~_fits("amount", 5, 2)),
    ]
    out = [
        df.filter(F.col(col).isNotNull() & bad).select(
            F.lit(table).alias("table_name"),
            F.col(first_column(table)).cast("long").alias("key_value"),
            F.lit(col).alias("column_name"),
            F.col(col).cast("string").alias("value"),
        )
        for table, df, col, bad in rules
    ]
    return _union(out).distinct()


def _key_text(df: DataFrame, cols: list[str]) -> F.Column:
    parts = []
    for c in cols:
        if dict(df.dtypes)[c] == "timestamp":
            parts.append(micros(c).cast("string"))
        else:
            parts.append(F.col(c).cast("string"))
    return F.concat_ws("|", *parts)


def _repeats(df: DataFrame, table: str, rule: str, cols: list[str]) -> DataFrame:
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            _key_text(df, cols).alias("key_value"),
            "n",
        )
    )


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, key_value, n) for key values held by two or more rows."""
    out = [
        _repeats(tables[t], t, "primary key", cols)
        for t, cols in PRIMARY_KEYS.items()
        if t in tables
    ]
    if "store" in tables:
        out.append(_repeats(tables["store"], "store", "manager", ["manager_staff_id"]))
    if "rental" in tables:
        out.append(
            _repeats(current_rentals(tables["rental"]), "rental", "natural key", RENTAL_NATURAL_KEY)
        )
    return _union(out)


def check_unique_where(df: DataFrame, key: list[str], where: F.Column) -> DataFrame:
    """Repeated keys within the rows matching ``where``: (key..., n)."""
    return (
        df.filter(where)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def check_one_open_rental_per_copy(rental_current: DataFrame) -> DataFrame:
    """Copies with two or more open rentals: (inventory_id, n)."""
    return check_unique_where(
        rental_current, ["inventory_id"], F.col("return_date").isNull()
    )


#: Rows that one task counts. Runs of ids take few bytes in a shuffle and many in memory, so tasks are dealt by rows.
ROWS_PER_TASK = 500_000
#: Tasks that first count the rows naming one parent, however many they are.
SPREAD = 16


def references(tables: dict[str, DataFrame], rows_per_task: int = ROWS_PER_TASK) -> tuple[DataFrame, dict[str, list[str]]]:
    """Every parent id that exists or is named: (parent, id, known, uses).

    ``parent`` is the place of its table in the dictionary that is returned too, with
    the rules ('child.column') of each parent table. ``uses`` has the number of
    child rows under each rule, in their order; ``known`` says whether a parent row has the id.
    """
    keys = [(child, col, parent) for child, col, parent in FOREIGN_KEYS if child in tables]
    rules = {p: [f"{child}.{col}" for child, col, parent in keys if parent == p] for p in sorted({p for _, _, p in FOREIGN_KEYS if p in tables})}
    places = {rule: (p, k) for p, parent in enumerate(rules) for k, rule in enumerate(rules[parent])}

    named = []
    for child in sorted({child for child, _, _ in keys}):
        own = [(col, *places[f"{child}.{col}"]) for c, col, parent in keys if c == child and parent in rules]
        if own:
            spread = F.pmod(F.xxhash64(first_column(child), *[col for col, _, _ in own]), F.lit(SPREAD)).cast("int")
            named.append(tables[child].select(spread.alias("spread"), F.explode(F.array(*[
                F.struct(F.lit(p).alias("parent"), F.lit(k).alias("rule"), F.col(col).cast("long").alias("id")) for col, p, k in own
            ])).alias("r")).select("spread", "r.*").filter("id is not null"))
    known = _union([tables[t].select(F.lit(p).alias("parent"), F.col(first_column(t)).cast("long").alias("id"), F.lit(True).alias("known"),
                                     F.lit(None).cast("int").alias("rule"), F.lit(0).cast("long").alias("n")) for p, t in enumerate(rules)])

    sizes = _union([df.select(F.lit(name).alias("name")) for name, df in tables.items()]).groupBy("name").count().collect()  # one per table
    columns = {name: (name in rules) + sum(child == name for child, _, _ in keys) for name in tables}
    tasks = -(-sum(row["count"] * columns[row["name"]] for row in sizes) // rows_per_task) or 1
    if named:
        counts = _union(named).repartition(tasks, "parent", "id", "spread").groupBy("parent", "id", "spread", "rule").agg(F.count(F.lit(1)).alias("n"))
        known = known.unionByName(counts.select("parent", "id", F.lit(False).alias("known"), "rule", "n"))
    uses = [F.sum(F.when(F.col("rule") == k, F.col("n")).otherwise(0)).alias(f"uses_{k}") for k in range(max([1, *map(len, rules.values())]))]
    found = known.repartition(tasks, "parent", "id").groupBy("parent", "id").agg(F.max("known").alias("known"), *uses)
    return found.select("parent", "id", "known", F.array(*[f"uses_{k}" for k in range(len(uses))]).alias("uses")), rules


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(rule, missing_id, n): child values naming no parent row; n counts child rows."""
    found, rules = references(tables)
    names = F.array(*[F.array(*[F.lit(rule) for rule in own]).cast("array<string>") for own in rules.values()])
    return (
        found.filter(~F.col("known"))
        .select("parent", F.col("id").alias("missing_id"), F.posexplode("uses").alias("rule", "n"))
        .filter("n > 0")
        .select(names[F.col("parent")][F.col("rule")].alias("rule"), "missing_id", "n")
    )


def restrict_delete(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, allowed, references) for every parent row.

    A row may be deleted only when no child row references it.
    """
    found, rules = references(tables)
    total = F.aggregate("uses", F.lit(0).cast("long"), lambda a, n: a + n)
    return found.filter("known").select(
        F.array(*map(F.lit, rules))[F.col("parent")].alias("table_name"), "id", (total == 0).alias("allowed"), total.alias("references")
    )


def cascade_key_update(
    tables: dict[str, DataFrame], parent: str, id_map: DataFrame, now: F.Column | None = None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Change parent keys (id_map: old_id, new_id) and carry them into children.

    A key referenced through a non-cascading foreign key refuses the change
    for that id: neither the parent nor any child changes. So does a new id
    that another parent row has or that several ids ask for. Otherwise the
    parent and every cascading child get the new id, and changed rows get a
    new last_update.

    Returns (new tables, report). The report has one row per affected table
    and column: action UPDATE (parent), CASCADE or REFUSE, and rows.
    """
    stamp = F.current_timestamp() if now is None else now
    pk = first_column(parent)
    m = id_map.select(F.col("old_id").cast("long"), F.col("new_id").cast("long"))
    children = [(c, col) for c, col, p in FOREIGN_KEYS if p == parent and c in tables]
    blocking = [
        tables[c].select(F.col(col).cast("long").alias("old_id"))
        for c, col in children
        if (c, col) in NON_CASCADING
    ]
    moves = m.filter("old_id <> new_id")
    in_use = tables[parent].select(F.col(pk).cast("long").alias("new_id"))
    claimed = moves.groupBy("new_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    refusals = [
        moves.join(in_use, "new_id", "left_semi").select("old_id"),
        moves.join(claimed, "new_id", "left_semi").select("old_id"),
        *blocking,
    ]
    refused = m.join(_union(refusals).distinct(), "old_id", "left_semi")
    allowed = m.join(refused.select("old_id"), "old_id", "left_anti")

    def remap(df: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
        j = df.join(
            allowed.withColumnRenamed("old_id", "_old").withColumnRenamed("new_id", "_new"),
            F.col(col).cast("long") == F.col("_old"),
            "left",
        )
        changed = F.col("_new").isNotNull()
        cols = []
        for c in df.columns:
            if c == col:
                cols.append(F.when(changed, F.col("_new")).otherwise(F.col(c)).cast(
                    df.schema[c].dataType).alias(c))
            elif c == "last_update":
                cols.append(F.when(changed, stamp).otherwise(F.col(c)).alias(c))
            else:
                cols.append(F.col(c))
        return j.select(*cols), j.filter(changed)

    new_tables = dict(tables)
    report = []
    new_tables[parent], hit = remap(tables[parent], pk)
    report.append(hit.select(F.lit(parent).alias("table_name"), F.lit(pk).alias("column_name"),
                             F.lit("UPDATE").alias("action")))
    ref_parent = tables[parent].join(
        refused.select(F.col("old_id").alias(pk)), pk, "left_semi"
    )
    report.append(ref_parent.select(F.lit(parent).alias("table_name"), F.lit(pk).alias("column_name"),
                                    F.lit("REFUSE").alias("action")))
    for child, col in children:
        if (child, col) in NON_CASCADING:
            blocked = tables[child].join(
                refused.select(F.col("old_id").alias(col)), col, "left_semi"
            )
            report.append(blocked.select(F.lit(child).alias("table_name"),
                                         F.lit(col).alias("column_name"),
                                         F.lit("REFUSE").alias("action")))
            continue
        new_tables[child], hit = remap(new_tables[child], col)
        report.append(hit.select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                                 F.lit("CASCADE").alias("action")))
    summary = (
        _union(report)
        .groupBy("table_name", "column_name", "action")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return new_tables, summary


def _not_null_sql() -> str:
    parts = []
    for name in [
        "store", "staff", "address", "renter", "film", "actor",
        "film_actor", "film_category", "inventory", "rental", "payment",
    ]:
        key = first_column(name)
        for c in required_columns(name):
            parts.append(
                f"SELECT '{name}' AS table_name, {key} AS key_value, '{c}' AS column_name "
                f"FROM {name} WHERE {c} IS NULL"
            )
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


CHECK_NOT_NULL_SQL = _not_null_sql()

CHECK_DOMAINS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'film' AS table_name, film_id AS key_value, 'release_year' AS column_name,
         CAST(release_year AS VARCHAR) AS value
  FROM film WHERE release_year IS NOT NULL AND release_year NOT BETWEEN 1901 AND 2155
  UNION ALL
  SELECT 'film', film_id, 'rating', rating FROM film
  WHERE rating IS NOT NULL AND rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
  UNION ALL
  SELECT 'film', film_id, 'rental_rate', CAST(rental_rate AS VARCHAR) FROM film
  WHERE rental_rate IS NOT NULL AND (TRY_CAST(rental_rate AS DECIMAL(4,2)) IS NULL
        OR TRY_CAST(rental_rate AS DECIMAL(4,2)) <> rental_rate)
  UNION ALL
  SELECT 'film', film_id, 'replacement_cost', CAST(replacement_cost AS VARCHAR) FROM film
  WHERE replacement_cost IS NOT NULL AND (TRY_CAST(replacement_cost AS DECIMAL(5,2)) IS NULL
        OR TRY_CAST(replacement_cost AS DECIMAL(5,2)) <> replacement_cost)
  UNION ALL
  SELECT 'payment', payment_id, 'amount', CAST(amount AS VARCHAR) FROM payment
  WHERE amount IS NOT NULL AND (TRY_CAST(amount AS DECIMAL(5,2)) IS NULL
        OR TRY_CAST(amount AS DECIMAL(5,2)) <> amount)
)
"""


def _unique_sql() -> str:
    parts = []
    for t, cols in PRIMARY_KEYS.items():
        text = " || '|' || ".join(
            f"CAST(epoch_us({c}) AS VARCHAR)" if c == "payment_date" else f"CAST({c} AS VARCHAR)"
            for c in cols
        )
        group = ", ".join(cols)
        parts.append(
            f"SELECT '{t}' AS table_name, 'primary key' AS rule, {text} AS key_value, COUNT(*) AS n "
            f"FROM {t} GROUP BY {group} HAVING COUNT(*) > 1"
        )
    parts.append(
        "SELECT 'store', 'manager', CAST(manager_staff_id AS VARCHAR), COUNT(*) FROM store "
        "GROUP BY manager_staff_id HAVING COUNT(*) > 1"
    )
    parts.append(
        "SELECT 'rental', 'natural key', CAST(epoch_us(rental_date) AS VARCHAR) || '|' || "
        "CAST(inventory_id AS VARCHAR) || '|' || CAST(customer_id AS VARCHAR), COUNT(*) "
        "FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY "
        "last_update DESC) AS _rn FROM rental) WHERE _rn = 1) "
        "GROUP BY rental_date, inventory_id, customer_id HAVING COUNT(*) > 1"
    )
    return "\nUNION ALL\n".join(parts)


CHECK_UNIQUE_KEYS_SQL = _unique_sql()

CHECK_ONE_OPEN_RENTAL_PER_COPY_SQL = """
SELECT inventory_id, COUNT(*) AS n
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS _rn
                     FROM rental) WHERE _rn = 1)
WHERE return_date IS NULL GROUP BY inventory_id HAVING COUNT(*) > 1
"""


def _fk_sql() -> str:
    parts = []
    for child, col, parent in FOREIGN_KEYS:
        pk = first_column(parent)
        parts.append(
            f"SELECT '{child}.{col}' AS rule, c.{col} AS missing_id, COUNT(*) AS n FROM {child} c "
            f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{col}) "
            f"GROUP BY c.{col}"
        )
    return "\nUNION ALL\n".join(parts)


CHECK_FOREIGN_KEYS_SQL = _fk_sql()


def _restrict_sql() -> str:
    parts = []
    for parent in sorted({p for _, _, p in FOREIGN_KEYS}):
        pk = first_column(parent)
        refs = " UNION ALL ".join(
            f"SELECT {col} AS v FROM {child} WHERE {col} IS NOT NULL"
            for child, col, p in FOREIGN_KEYS
            if p == parent
        )
        parts.append(
            f"SELECT '{parent}' AS table_name, p.id, r.n IS NULL AS allowed, COALESCE(r.n, 0) AS references "
            f"FROM (SELECT DISTINCT {pk} AS id FROM {parent}) p "
            f"LEFT JOIN (SELECT v, COUNT(*) AS n FROM ({refs}) GROUP BY v) r ON r.v = p.id"
        )
    return "\nUNION ALL\n".join(parts)


RESTRICT_DELETE_SQL = _restrict_sql()
