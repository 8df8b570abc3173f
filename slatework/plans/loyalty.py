"""Restaurant loyalty analyses over the till log, the menu and sign-ups.

Inputs: ``orders`` (customer_id, order_date, product_id, ...), ``menu``
(product_id, product_name, price) and ``memberships`` (customer_id,
join_date).  Identical order rows are separate purchases and all count.
Customer ids are compared exactly; a NULL customer id forms one group
wherever customers are grouped.

Scale notes: the menu is a fixed, small dimension and is broadcast behind a
row-count check.  Memberships grow with the customer base and are reduced to
one join date per customer before they are joined.  One walk-in account can
hold a large share of all rows, so per-customer choices (first day, last day
before joining, ranks) are computed on partial aggregates and joined back on
(customer, day), never by sorting all of one customer's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slatework.functions.columns import date_literal, month_start, utc_date
from slatework.operators.relational import (
    bounded_broadcast, count_if, earliest_on_or_after, group_count_ranked,
    latest_day_before, rank_flagged, rows_at_extreme, top_k)
from slatework.sources import catalog
from slatework.sources.tables import (DINER_ORDER_SCHEMA, MEMBERSHIP_SCHEMA,
                                      MENU_SCHEMA, Tables)

MENU_BROADCAST_MAX_ROWS = 100_000
BONUS_PRODUCT = "sushi"
POINTS_RATE = 10
BONUS_RATE = 20


# ---------------------------------------------------------------- helpers

def menu_side(menu: DataFrame) -> DataFrame:
    """The menu, broadcast when its size is within the checked bound."""
    return bounded_broadcast(menu.select("product_id", "product_name", "price"),
                             MENU_BROADCAST_MAX_ROWS)


def matched_orders(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Orders whose product is on the menu, with product_name and price."""
    return orders.join(menu_side(menu), on="product_id", how="inner")


def join_dates(memberships: DataFrame) -> DataFrame:
    """One row per member: the earliest non-NULL join date."""
    return (memberships.where(F.col("join_date").isNotNull())
            .groupBy("customer_id").agg(F.min("join_date").alias("join_date")))


def with_join_date(orders: DataFrame, memberships: DataFrame) -> DataFrame:
    """Orders with their customer's join date (NULL for non-members).

    The walk-in account can hold a large share of all orders.  Its distinct
    order days get the join date first and orders are matched on customer and
    day, so its orders are spread over those days.
    """
    days = (orders.select("customer_id", "order_date").distinct()
            .join(join_dates(memberships), "customer_id"))
    return orders.join(days, ["customer_id", "order_date"], "left")


def points_expr(rate: int = POINTS_RATE, bonus_rate: int = BONUS_RATE,
                bonus_product: str = BONUS_PRODUCT):
    price = F.col("price").cast("long")
    return (F.when(F.col("product_name") == bonus_product, price * bonus_rate)
            .otherwise(price * rate))


# ---------------------------------------------------------------- analyses

def total_spend(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Total menu price of each customer's matched orders."""
    return (matched_orders(orders, menu).groupBy("customer_id")
            .agg(F.sum(F.col("price").cast("long")).alias("total_spent")))


def visit_days(orders: DataFrame) -> DataFrame:
    """Distinct order days per customer, menu match or not."""
    days = orders.select("customer_id", "order_date").distinct()
    return (days.groupBy("customer_id")
            .agg(F.count("order_date").alias("days_visited")))


def first_items(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Every menu item bought on each customer's first order day."""
    first_day = rows_at_extreme(
        orders.select("customer_id", "order_date", "product_id"),
        ["customer_id"], "order_date", "min")
    return (matched_orders(first_day, menu)
            .select("customer_id", "product_name"))


def best_seller(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """The most bought product name (ties by name) and its count."""
    counts = (matched_orders(orders, menu).groupBy("product_name")
              .agg(F.count(F.lit(1)).alias("total_item")))
    return top_k(counts, [F.col("total_item").desc(),
                          F.col("product_name").asc()], 1)


def favorite_item(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought product name (ties by name)."""
    best = group_count_ranked(matched_orders(orders, menu),
                              ["customer_id"], "product_name")
    return best.select("customer_id", "product_name",
                       F.col("_count").alias("total_item"))


def first_after_joining(orders: DataFrame, menu: DataFrame,
                        memberships: DataFrame) -> DataFrame:
    """One first purchase on or after each member's join date."""
    chosen = earliest_on_or_after(
        orders.select("customer_id", "order_date", "product_id"),
        join_dates(memberships), "customer_id", "order_date", "join_date",
        tie_breakers=[F.col("product_id").isNull(), F.col("product_id")])
    return matched_orders(chosen, menu).select("customer_id", "product_name")


def last_before_joining(orders: DataFrame, menu: DataFrame,
                        memberships: DataFrame) -> DataFrame:
    """Every item bought on each member's last order day before joining."""
    day = latest_day_before(
        orders.select("customer_id", "order_date", "product_id"),
        join_dates(memberships), "customer_id", "order_date", "join_date")
    return (matched_orders(day, menu).select("customer_id", "product_name")
            .orderBy("customer_id"))


def spend_before_joining(orders: DataFrame, menu: DataFrame,
                         memberships: DataFrame) -> DataFrame:
    """Items and spend of each member strictly before joining."""
    daily = matched_orders(orders, menu).groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("items"), F.sum(F.col("price").cast("long")).alias("spent"))
    before = (daily.join(join_dates(memberships), "customer_id")
              .where(F.col("order_date") < F.col("join_date")))
    return before.groupBy("customer_id").agg(
        F.sum("items").alias("total_items"), F.sum("spent").alias("total_spent"))


def points(orders: DataFrame, menu: DataFrame,
           bonus_product: str = BONUS_PRODUCT, rate: int = POINTS_RATE,
           bonus_rate: int = BONUS_RATE) -> DataFrame:
    """Points per customer: ``rate`` per unit, ``bonus_rate`` for the bonus product."""
    return (matched_orders(orders, menu).groupBy("customer_id")
            .agg(F.sum(points_expr(rate, bonus_rate, bonus_product))
                 .alias("total_points")))


def promo_points(orders: DataFrame, menu: DataFrame, memberships: DataFrame,
                 cutoff: str = "2021-01-31", bonus_product: str = BONUS_PRODUCT,
                 last_bonus_day: int = 7, rate: int = POINTS_RATE,
                 bonus_rate: int = BONUS_RATE) -> DataFrame:
    """Points up to ``cutoff`` with the bonus rate on everything a member buys
    from the join date through ``last_bonus_day`` days later (inclusive, so 7
    gives eight days).  The two bonuses do not stack; non-members score too.
    """
    recent = orders.where(F.col("order_date") <= date_literal(cutoff))
    daily = matched_orders(recent, menu).groupBy("customer_id", "order_date").agg(
        F.sum(points_expr(rate, bonus_rate, bonus_product)).alias("normal"),
        F.sum(F.col("price").cast("long") * bonus_rate).alias("bonus"))
    in_first_week = F.col("order_date").between(
        F.col("join_date"), F.date_add(F.col("join_date"), last_bonus_day))
    earned = F.when(in_first_week, F.col("bonus")).otherwise(F.col("normal"))
    return (daily.join(join_dates(memberships), "customer_id", "left")
            .groupBy("customer_id").agg(F.sum(earned).alias("total_points")))


def member_ledger(orders: DataFrame, menu: DataFrame, memberships: DataFrame,
                  sort: bool = True) -> DataFrame:
    """Every matched purchase with price and a Y/N member-at-the-time flag."""
    ledger = (with_join_date(matched_orders(orders, menu), memberships)
              .select("customer_id", "order_date", "product_name", "price",
                      F.when(F.col("order_date") >= F.col("join_date"), "Y")
                      .otherwise("N").alias("member")))
    return ledger.orderBy("customer_id", "order_date") if sort else ledger


def ranked_ledger(orders: DataFrame, menu: DataFrame,
                  memberships: DataFrame) -> DataFrame:
    """The member ledger plus the rank of each member-period purchase date."""
    ledger = member_ledger(orders, menu, memberships, sort=False)
    ranked = rank_flagged(ledger, ["customer_id"], "order_date",
                          F.col("member") == "Y", "ranking")
    return ranked.orderBy("customer_id", "order_date")


def customer_summary(orders: DataFrame, menu: DataFrame,
                     memberships: DataFrame) -> DataFrame:
    """One profile row per customer id seen in the till log."""
    priced = (orders.where(F.col("customer_id").isNotNull())
              .join(menu_side(menu), on="product_id", how="left"))
    profile = priced.groupBy("customer_id").agg(
        F.sum(F.col("price").cast("long")).alias("total_spent"),
        F.sum(points_expr()).alias("total_points"),
        F.count_distinct("order_date").alias("days_visited"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    return (profile.join(join_dates(memberships), on="customer_id", how="left")
            .withColumn("is_member", F.col("join_date").isNotNull()))


def monthly_revenue(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Items sold and revenue per month and product name."""
    return (matched_orders(orders, menu)
            .groupBy(month_start("order_date").alias("month"), "product_name")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.sum(F.col("price").cast("long")).alias("revenue")))


def basket_pairs(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of items bought by one customer on one day, with the baskets that have both.

    A basket has each item once, so it has no more items than the menu, and its
    pairs are made from that short list.
    """
    items = (matched_orders(orders, menu).where(F.col("customer_id").isNotNull())
             .groupBy("customer_id", "order_date")
             .agg(F.array_sort(F.collect_set("product_name")).alias("items")))
    return (items.select("items", F.posexplode("items").alias("at", "item_a"))
            .select("item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))
            .orderBy(F.desc("baskets"), "item_a", "item_b"))


def late_uploads(orders: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per order day: rows, rows uploaded more than a day late, worst delay."""
    delay = F.datediff(utc_date("recorded_at"), F.col("order_date"))
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_if(delay > late_after_days).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"))


def distinct_customers_approx(orders: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct card holders per month."""
    return (orders.groupBy(month_start("order_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd)
                 .alias("approx_customers")))


def order_fault(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Orders tagged with the first fault that prevents attributing them."""
    ids = bounded_broadcast(
        menu.select("product_id").distinct()
        .withColumn("_on_menu", F.lit(True)), MENU_BROADCAST_MAX_ROWS)
    tagged = orders.join(ids, on="product_id", how="left")
    reason = (F.when(F.col("customer_id").isNull(), "no_customer")
              .when(F.col("product_id").isNull(), "no_product")
              .when(F.col("_on_menu").isNull(), "unknown_product"))
    return tagged.select("customer_id", "order_date", "product_id",
                         "recorded_at", reason.alias("reason"))


def member_retention(orders: DataFrame, memberships: DataFrame,
                     months: int = 3) -> DataFrame:
    """Per sign-up month: members, and how many ordered in each of the next
    ``months`` calendar months after the month they joined.

    A month after the last order's is not known yet and NULL.  Orders are first
    reduced to distinct (customer, month) pairs, so a busy account contributes
    one row per month.
    """
    joined = join_dates(memberships).withColumn("signup_month", month_start("join_date"))
    active = (orders.where(F.col("customer_id").isNotNull())
              .select("customer_id", month_start("order_date").alias("order_month"))
              .distinct())
    offsets = (active.join(joined.select("customer_id", "signup_month"), on="customer_id")
               .select("signup_month", F.months_between("order_month", "signup_month")
                       .cast("int").alias("months_after")))
    retained = offsets.groupBy("signup_month").agg(*[
        count_if(F.col("months_after") == k).cast("long").alias(f"retained_month_{k}")
        for k in range(1, months + 1)])
    members = joined.groupBy("signup_month").agg(F.count(F.lit(1)).alias("members"))
    last_day = orders.agg(F.max("order_date")).scalar()
    return (members.join(retained, on="signup_month", how="left")
            .select("signup_month", "members",
                    *[F.when(F.add_months("signup_month", k) <= last_day,
                             F.coalesce(f"retained_month_{k}", F.lit(0))).alias(f"retained_month_{k}")
                      for k in range(1, months + 1)]))


def joining_effect(orders: DataFrame, menu: DataFrame, memberships: DataFrame) -> DataFrame:
    """Members' purchases by week around their join date.

    Week 0 begins on the join date.  A member counts in the weeks that lie
    wholly between the first and the last order date of the log, also without
    an order.  Returns (week, members, active_members, items, total_spent).

    Members are counted by join date before they are spread over weeks, and
    orders are reduced to one row per customer and day before they meet the
    join dates.
    """
    joined = join_dates(memberships).where(F.col("customer_id").isNotNull())
    first_day, last_day = (orders.agg(f("order_date")).scalar() for f in (F.min, F.max))
    first_week = F.ceil(F.datediff(first_day, "join_date") / 7).cast("int")
    last_week = (F.floor((F.datediff(last_day, "join_date") + 1) / 7) - 1).cast("int")
    observed = (joined.groupBy("join_date").agg(F.count(F.lit(1)).alias("members"))
                .select("join_date", "members", first_week.alias("first"), last_week.alias("last"))
                .where(F.col("first") <= F.col("last")))
    members = (observed.select("members", F.explode(F.sequence("first", "last")).alias("week"))
               .groupBy("week").agg(F.sum("members").alias("members")))
    days = (orders.join(menu_side(menu), "product_id", "left").groupBy("customer_id", "order_date")
            .agg(F.count("product_name").alias("items"), F.sum("price").alias("spent")))
    weekly = (days.join(joined, "customer_id")
              .withColumn("week", F.floor(F.datediff("order_date", "join_date") / 7).cast("int"))
              .where(F.col("week").between(first_week, last_week))
              .groupBy("week", "customer_id").agg(F.sum("items").alias("items"), F.sum("spent").alias("spent"))
              .groupBy("week").agg(F.count(F.lit(1)).alias("active_members"), F.sum("items").alias("items"),
                                   F.sum("spent").alias("total_spent")))
    return members.join(weekly, "week", "left").select(
        "week", "members", F.coalesce("active_members", F.lit(0)).alias("active_members"),
        F.coalesce("items", F.lit(0)).alias("items"), "total_spent")


# ------------------------------------------------------- stored tables

ORDERS_QUARANTINE_TABLE = "diner_orders_quarantine"
ORDERS_CLEAN_TABLE = "diner_orders_clean"
LOYALTY_NAMESPACE = "restaurant"


def validate_orders(orders: DataFrame, menu: DataFrame,
                    quarantine_table: str = ORDERS_QUARANTINE_TABLE,
                    clean_table: str = ORDERS_CLEAN_TABLE) -> DataFrame:
    """Quarantine till rows that cannot be attributed to a customer and a menu
    item; good rows are stored unchanged.  Returns the quarantined rows."""
    tagged = order_fault(orders, menu)
    catalog.store_table(tagged.where(F.col("reason").isNull()).drop("reason"),
                        clean_table)
    return catalog.store_table(tagged.where(F.col("reason").isNotNull()),
                               quarantine_table)


def load_tables(spark: SparkSession, orders: DataFrame, menu: DataFrame,
                memberships: DataFrame, namespace: str = LOYALTY_NAMESPACE) -> DataFrame:
    """Create the restaurant namespace with typed orders, menu and members
    tables and append the raw rows, duplicates and NULLs included.

    Returns the loaded orders table (the upload time is not part of it).
    """
    catalog.create_namespace(spark, namespace, use=False)
    order_schema = T.StructType([f for f in DINER_ORDER_SCHEMA.fields
                                 if f.name != "recorded_at"])
    loaded = {}
    for name, schema, rows in (("orders", order_schema, orders),
                               ("menu", MENU_SCHEMA, menu),
                               ("members", MEMBERSHIP_SCHEMA, memberships)):
        qualified = f"{namespace}.{name}"
        catalog.create_table(spark, qualified, schema)
        loaded[name] = catalog.append_rows(rows, qualified)
    return loaded["orders"]


# ------------------------------------------------------- reference SQL

TOTAL_SPEND_SQL = """
SELECT o.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_spent
FROM diner_orders o JOIN menu_items m ON o.product_id = m.product_id
GROUP BY o.customer_id
"""

VISIT_DAYS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS days_visited
FROM diner_orders GROUP BY customer_id
"""

FIRST_ITEMS_SQL = """
WITH first_day AS (
  SELECT customer_id, MIN(order_date) AS d FROM diner_orders
  WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT o.customer_id, m.product_name
FROM diner_orders o
JOIN first_day f ON o.customer_id = f.customer_id AND o.order_date = f.d
JOIN menu_items m ON o.product_id = m.product_id
"""

BEST_SELLER_SQL = """
SELECT m.product_name, COUNT(*) AS total_item
FROM diner_orders o JOIN menu_items m ON o.product_id = m.product_id
GROUP BY m.product_name
ORDER BY total_item DESC, m.product_name ASC
LIMIT 1
"""

FAVORITE_ITEM_SQL = """
WITH c AS (
  SELECT o.customer_id, m.product_name, COUNT(*) AS total_item
  FROM diner_orders o JOIN menu_items m ON o.product_id = m.product_id
  GROUP BY o.customer_id, m.product_name),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
                               ORDER BY total_item DESC, product_name) AS rn
  FROM c)
SELECT customer_id, product_name, total_item FROM r WHERE rn = 1
"""

_JOIN_DATES_CTE = """
j AS (SELECT customer_id, MIN(join_date) AS join_date FROM memberships
      WHERE join_date IS NOT NULL GROUP BY customer_id)"""

FIRST_AFTER_JOINING_SQL = f"""
WITH {_JOIN_DATES_CTE},
c AS (
  SELECT o.customer_id, o.product_id,
         ROW_NUMBER() OVER (PARTITION BY o.customer_id
                            ORDER BY o.order_date, o.product_id NULLS LAST) AS rn
  FROM diner_orders o JOIN j ON o.customer_id = j.customer_id
  WHERE o.order_date >= j.join_date)
SELECT c.customer_id, m.product_name
FROM c JOIN menu_items m ON c.product_id = m.product_id
WHERE c.rn = 1
"""

LAST_BEFORE_JOINING_SQL = f"""
WITH {_JOIN_DATES_CTE},
d AS (
  SELECT o.customer_id, MAX(o.order_date) AS d
  FROM diner_orders o JOIN j ON o.customer_id = j.customer_id
  WHERE o.order_date < j.join_date GROUP BY o.customer_id)
SELECT o.customer_id, m.product_name
FROM diner_orders o
JOIN d ON o.customer_id = d.customer_id AND o.order_date = d.d
JOIN menu_items m ON o.product_id = m.product_id
ORDER BY o.customer_id
"""

SPEND_BEFORE_JOINING_SQL = f"""
WITH {_JOIN_DATES_CTE}
SELECT o.customer_id, COUNT(*) AS total_items,
       CAST(SUM(m.price) AS BIGINT) AS total_spent
FROM diner_orders o
JOIN menu_items m ON o.product_id = m.product_id
JOIN j ON o.customer_id = j.customer_id
WHERE o.order_date < j.join_date
GROUP BY o.customer_id
"""

POINTS_SQL = """
SELECT o.customer_id,
       CAST(SUM(CASE WHEN m.product_name = 'sushi' THEN CAST(m.price AS BIGINT) * 20
                     ELSE CAST(m.price AS BIGINT) * 10 END) AS BIGINT) AS total_points
FROM diner_orders o JOIN menu_items m ON o.product_id = m.product_id
GROUP BY o.customer_id
"""

PROMO_POINTS_SQL = f"""
WITH {_JOIN_DATES_CTE}
SELECT o.customer_id,
       CAST(SUM(CASE
         WHEN o.order_date BETWEEN j.join_date AND j.join_date + INTERVAL 7 DAY
           THEN CAST(m.price AS BIGINT) * 20
         WHEN m.product_name = 'sushi' THEN CAST(m.price AS BIGINT) * 20
         ELSE CAST(m.price AS BIGINT) * 10 END) AS BIGINT) AS total_points
FROM diner_orders o
JOIN menu_items m ON o.product_id = m.product_id
LEFT JOIN j ON o.customer_id = j.customer_id
WHERE o.order_date <= DATE '2021-01-31'
GROUP BY o.customer_id
"""

MEMBER_LEDGER_SQL = f"""
WITH {_JOIN_DATES_CTE}
SELECT o.customer_id, o.order_date, m.product_name, m.price,
       CASE WHEN o.order_date >= j.join_date THEN 'Y' ELSE 'N' END AS member
FROM diner_orders o
JOIN menu_items m ON o.product_id = m.product_id
LEFT JOIN j ON o.customer_id = j.customer_id
ORDER BY o.customer_id NULLS FIRST, o.order_date
"""

RANKED_LEDGER_SQL = f"""
WITH {_JOIN_DATES_CTE},
l AS (
  SELECT o.customer_id, o.order_date, m.product_name, m.price,
         CASE WHEN o.order_date >= j.join_date THEN 'Y' ELSE 'N' END AS member
  FROM diner_orders o
  JOIN menu_items m ON o.product_id = m.product_id
  LEFT JOIN j ON o.customer_id = j.customer_id)
SELECT *, CAST(CASE WHEN member = 'Y' THEN
            RANK() OVER (PARTITION BY customer_id, member ORDER BY order_date)
          END AS INTEGER) AS ranking
FROM l
ORDER BY customer_id NULLS FIRST, order_date
"""

CUSTOMER_SUMMARY_SQL = f"""
WITH {_JOIN_DATES_CTE},
p AS (
  SELECT o.customer_id,
         CAST(SUM(m.price) AS BIGINT) AS total_spent,
         CAST(SUM(CASE WHEN m.product_name = 'sushi' THEN CAST(m.price AS BIGINT) * 20
                       ELSE CAST(m.price AS BIGINT) * 10 END) AS BIGINT) AS total_points,
         COUNT(DISTINCT o.order_date) AS days_visited,
         MIN(o.order_date) AS first_order_date,
         MAX(o.order_date) AS last_order_date
  FROM diner_orders o LEFT JOIN menu_items m ON o.product_id = m.product_id
  WHERE o.customer_id IS NOT NULL
  GROUP BY o.customer_id)
SELECT p.*, j.join_date, j.join_date IS NOT NULL AS is_member
FROM p LEFT JOIN j ON p.customer_id = j.customer_id
"""

MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, m.product_name,
       COUNT(*) AS items, CAST(SUM(m.price) AS BIGINT) AS revenue
FROM diner_orders o JOIN menu_items m ON o.product_id = m.product_id
GROUP BY 1, 2
"""

BASKET_PAIRS_SQL = """
WITH basket AS (
  SELECT DISTINCT customer_id, order_date, product_name
  FROM diner_orders JOIN menu_items USING (product_id) WHERE customer_id IS NOT NULL)
SELECT a.product_name AS item_a, b.product_name AS item_b, COUNT(*) AS baskets
FROM basket a JOIN basket b ON a.customer_id = b.customer_id AND a.order_date = b.order_date
 AND a.product_name < b.product_name
GROUP BY ALL ORDER BY baskets DESC, item_a, item_b
"""

LATE_UPLOADS_SQL = """
WITH d AS (
  SELECT order_date,
         CAST(to_timestamp(floor(epoch(recorded_at) / 86400) * 86400) AS DATE) - order_date AS delay
  FROM diner_orders)
SELECT order_date, COUNT(*) AS total_rows,
       COUNT(CASE WHEN delay > 1 THEN 1 END) AS late_rows,
       CAST(MAX(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY order_date
"""

JOINING_EFFECT_SQL = """
WITH j AS (SELECT customer_id, MIN(join_date) AS join_date FROM memberships
           WHERE join_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id),
span AS (SELECT MIN(order_date) AS first_day, MAX(order_date) AS last_day FROM diner_orders),
weeks AS (SELECT j.customer_id, j.join_date, CAST(w.week AS INTEGER) AS week
          FROM j, span, range(-2000, 2000) w(week)
          WHERE j.join_date + CAST(7 * w.week AS INTEGER) >= first_day
            AND j.join_date + CAST(7 * w.week + 6 AS INTEGER) <= last_day),
bought AS (SELECT weeks.week, weeks.customer_id, o.order_date, m.product_id AS item, m.price
           FROM weeks LEFT JOIN diner_orders o ON o.customer_id = weeks.customer_id
             AND o.order_date BETWEEN weeks.join_date + 7 * weeks.week AND weeks.join_date + 7 * weeks.week + 6
           LEFT JOIN menu_items m ON m.product_id = o.product_id)
SELECT week, COUNT(DISTINCT customer_id) AS members,
       COUNT(DISTINCT CASE WHEN order_date IS NOT NULL THEN customer_id END) AS active_members,
       COUNT(item) AS items, CAST(SUM(price) AS BIGINT) AS total_spent
FROM bought GROUP BY week
"""

MEMBER_RETENTION_SQL = f"""
WITH {_JOIN_DATES_CTE},
m AS (SELECT customer_id, CAST(date_trunc('month', join_date) AS DATE) AS signup_month FROM j),
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month
      FROM diner_orders WHERE customer_id IS NOT NULL),
o AS (SELECT m.signup_month,
             (year(a.order_month) - year(m.signup_month)) * 12
               + month(a.order_month) - month(m.signup_month) AS months_after
      FROM a JOIN m ON a.customer_id = m.customer_id)
SELECT m.signup_month, COUNT(*) AS members,
       CASE WHEN m.signup_month + INTERVAL 1 MONTH <= (SELECT MAX(order_date) FROM diner_orders)
            THEN COALESCE(MAX(r.r1), 0) END AS retained_month_1,
       CASE WHEN m.signup_month + INTERVAL 2 MONTH <= (SELECT MAX(order_date) FROM diner_orders)
            THEN COALESCE(MAX(r.r2), 0) END AS retained_month_2,
       CASE WHEN m.signup_month + INTERVAL 3 MONTH <= (SELECT MAX(order_date) FROM diner_orders)
            THEN COALESCE(MAX(r.r3), 0) END AS retained_month_3
FROM m LEFT JOIN (
  SELECT signup_month, COUNT(CASE WHEN months_after = 1 THEN 1 END) AS r1,
         COUNT(CASE WHEN months_after = 2 THEN 1 END) AS r2,
         COUNT(CASE WHEN months_after = 3 THEN 1 END) AS r3
  FROM o GROUP BY signup_month) r ON m.signup_month = r.signup_month
GROUP BY m.signup_month
"""

ORDER_FAULTS_SQL = """
SELECT o.customer_id, o.order_date, o.product_id, o.recorded_at,
       CASE WHEN o.customer_id IS NULL THEN 'no_customer'
            WHEN o.product_id IS NULL THEN 'no_product'
            ELSE 'unknown_product' END AS reason
FROM diner_orders o
WHERE o.customer_id IS NULL OR o.product_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM menu_items m WHERE m.product_id = o.product_id)
"""

LOADED_ORDERS_SQL = """
SELECT customer_id, order_date, product_id FROM diner_orders
"""


# ------------------------------------------------------- jobs (spark, dir)

def _t(spark, data_dir):
    return Tables(spark, data_dir)


def run_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return total_spend(t.orders(), t.menu())


def run_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return visit_days(_t(spark, data_dir).orders())


def run_first_items(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return first_items(t.orders(), t.menu())


def run_best_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return best_seller(t.orders(), t.menu())


def run_favorite_item(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return favorite_item(t.orders(), t.menu())


def run_first_after_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return first_after_joining(t.orders(), t.menu(), t.memberships())


def run_last_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return last_before_joining(t.orders(), t.menu(), t.memberships())


def run_spend_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return spend_before_joining(t.orders(), t.menu(), t.memberships())


def run_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return points(t.orders(), t.menu())


def run_promo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return promo_points(t.orders(), t.menu(), t.memberships())


def run_member_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return member_ledger(t.orders(), t.menu(), t.memberships())


def run_ranked_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return ranked_ledger(t.orders(), t.menu(), t.memberships())


def run_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return customer_summary(t.orders(), t.menu(), t.memberships())


def run_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return monthly_revenue(t.orders(), t.menu())


def run_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return basket_pairs(t.orders(), t.menu())


def run_late_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_uploads(_t(spark, data_dir).orders())


def run_distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_customers_approx(_t(spark, data_dir).orders())


def run_validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return validate_orders(t.orders(), t.menu())


def run_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return load_tables(spark, t.orders(), t.menu(), t.memberships())


def run_member_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return member_retention(t.orders(), t.memberships())


def run_joining_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return joining_effect(t.orders(), t.menu(), t.memberships())
