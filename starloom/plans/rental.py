"""Rental business: a normalized store database, its star schema and reports.

``db`` is a dict of DataFrames named like the normalized tables: payment,
rental, inventory, film, language, customer, address, city, country, store,
staff, actor, film_actor, category, film_category.  Questions a database
would answer with a stored function for one id (a balance, a holder, stock)
are answered here for every id in one job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, weekday
from starloom.operators.aggregate import group_concat
from starloom.operators.load import upsert

Db = dict[str, DataFrame]


def _geo(db: Db) -> DataFrame:
    """Address with city and (when known) country names; an export may hold them already."""
    if "city" not in db:
        return db["address"]
    return (db["address"].join(db["city"], "city_id")
            .join(db["country"], "country_id", "left"))


# ------------------------------------------------------------------ star

def dim_date(payment: DataFrame) -> DataFrame:
    """Observed payment dates with calendar parts; Monday = 1 day numbering.
    Payments without a date give one unknown-date member with NULL parts."""
    d = payment.select(F.to_date("payment_date").alias("date")).distinct()
    return d.select(date_key("date").alias("date_key"), "date", F.year("date").alias("year"),
                    F.quarter("date").alias("quarter"), F.month("date").alias("month"),
                    F.dayofmonth("date").alias("day"), F.weekofyear("date").alias("week"),
                    weekday("date", "isodow").isin(6, 7).alias("is_weekend"))


def dim_customer(db: Db, as_of: dt.date) -> DataFrame:
    """Customers with address, city and country; no history, so start and end
    date are both the load date."""
    g = _geo(db).select("address_id", "address", "address2", "district", "city", "country",
                        "postal_code", "phone")
    return (db["customer"].join(g, "address_id")
            .select(F.col("customer_id").alias("customer_key"), "customer_id", "first_name",
                    "last_name", "email", "address", "address2", "district", "city", "country",
                    "postal_code", "phone", "active",
                    F.col("create_date").cast("timestamp").alias("create_date"),
                    F.lit(as_of).alias("start_date"), F.lit(as_of).alias("end_date")))


def dim_movie(db: Db) -> DataFrame:
    """Films with their language (inner) and original language (left join); an export
    may hold both names already."""
    columns = [F.col("film_id").alias("movie_key"), "film_id", "title", "description",
               "release_year", "language", "original_language", "rental_duration", "length",
               "rating", "special_features"]
    if "language" not in db:
        return db["film"].select(*columns)
    lang = db["language"].select(F.col("language_id").alias("__lid"), F.col("name").alias("language"))
    orig = db["language"].select(F.col("language_id").alias("__oid"),
                                 F.col("name").alias("original_language"))
    f = db["film"]
    return (f.join(lang, f["language_id"] == lang["__lid"])
            .join(orig, f["original_language_id"] == orig["__oid"], "left")
            .select(*columns))


def dim_store(db: Db, as_of: dt.date) -> DataFrame:
    """Stores with geography and their manager's name."""
    g = _geo(db).select("address_id", "address", "address2", "district", "city", "country",
                        "postal_code")
    mgr = db["staff"].select(F.col("staff_id").alias("__mgr"),
                             F.col("first_name").alias("manager_first_name"),
                             F.col("last_name").alias("manager_last_name"))
    s = db["store"]
    return (s.join(g, "address_id").join(mgr, s["manager_staff_id"] == mgr["__mgr"])
            .select(F.col("store_id").alias("store_key"), "store_id", "address", "address2",
                    "district", "city", "country", "postal_code", "manager_first_name", "manager_last_name",
                    F.lit(as_of).alias("start_date"), F.lit(as_of).alias("end_date")))


def _rented(db: Db, *columns: str) -> DataFrame:
    """``rental_id`` with ``columns`` of the rental and its item.  Rentals meet their items
    before they meet payments, so that payments, the widest rows, are shuffled once for both."""
    return db["rental"].join(db["inventory"].select("inventory_id", "film_id", F.col("store_id").alias("item_store")),
                             "inventory_id").select("rental_id", *columns)


def fact_sales(db: Db) -> DataFrame:
    """One row per payment: customer from the rental, film and store from inventory."""
    r = _rented(db, "customer_id", "film_id", "item_store").withColumnRenamed("customer_id", "customer_key")
    p = db["payment"].select("rental_id", date_key("payment_date").alias("date_key"), "amount")
    return (p.join(r, "rental_id")
            .select("date_key", "customer_key", F.col("film_id").alias("movie_key"),
                    F.col("item_store").alias("store_key"), F.col("amount").alias("sales_amount")))


def star(db: Db, as_of: dt.date) -> dict[str, DataFrame]:
    return {"dimdate": dim_date(db["payment"]), "dimcustomer": dim_customer(db, as_of),
            "dimmovie": dim_movie(db), "dimstore": dim_store(db, as_of),
            "factsales": fact_sales(db)}


# --------------------------------------------------------------- revenue

def _payment_film(db: Db) -> DataFrame:
    return db["payment"].join(_rented(db, "film_id"), "rental_id")


def _customer_city(db: Db) -> DataFrame:
    g = _geo(db).select("address_id", "city")
    return db["customer"].select("customer_id", "address_id").join(g, "address_id").select("customer_id", "city")


def _payment_city(db: Db) -> DataFrame:
    return db["payment"].join(_customer_city(db), "customer_id")


def _revenue(amount: str) -> Column:
    """The sum of ``amount`` to a hundredth of a cent, which the order of adding does not change."""
    return F.round(F.sum(amount), 4).alias("revenue")


def revenue_by_month(payment: DataFrame, k: int = 10) -> DataFrame:
    """Revenue by calendar month number with years merged; the ``k`` best months."""
    return (payment.groupBy(F.month("payment_date").alias("month"))
            .agg(F.sum("amount").alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("month").asc()).limit(k))


def top_grossing_titles(db: Db, k: int = 10) -> DataFrame:
    f = db["film"].select("film_id", "title")
    return (_payment_film(db).join(f, "film_id").groupBy("title")
            .agg(F.sum("amount").alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("title").asc_nulls_last()).limit(k))


def top_grossing_cities(db: Db, k: int = 10) -> DataFrame:
    return (_payment_city(db).groupBy("city").agg(F.sum("amount").alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("city").asc_nulls_last()).limit(k))


def revenue_title_city_month(db: Db) -> DataFrame:
    """Revenue by (title, city, month) from the normalized tables."""
    titles = _rented(db, "film_id").join(db["film"].select("film_id", "title"), "film_id").select("rental_id", "title")
    paid = db["payment"].select("rental_id", "customer_id", F.month("payment_date").alias("month"), "amount")
    rows = paid.join(titles, "rental_id").join(_customer_city(db), "customer_id")
    return rows.groupBy("title", "city", "month").agg(_revenue("amount"))


def revenue_title_city_month_from_star(s: dict[str, DataFrame]) -> DataFrame:
    """The same report from the star: fact joined to date, movie and customer.
    A payment without a date keeps the unknown-date member (NULL key)."""
    d = s["dimdate"].select(F.col("date_key").alias("__dk"), "month")
    f = s["factsales"]
    rows = (f.join(d, f["date_key"].eqNullSafe(d["__dk"]))
            .join(s["dimmovie"].select("movie_key", "title"), "movie_key")
            .join(s["dimcustomer"].select("customer_key", "city"), "customer_key"))
    return rows.groupBy("title", "city", "month").agg(_revenue("sales_amount"))


def sales_by_category(db: Db) -> DataFrame:
    """Revenue per category; a film in several categories counts in each."""
    fc = db["film_category"].join(db["category"], "category_id").select(
        "film_id", F.col("name").alias("category"))
    return (_payment_film(db).join(fc, "film_id").groupBy("category")
            .agg(F.sum("amount").alias("total_sales")))


def sales_by_store(db: Db) -> DataFrame:
    """Revenue per store with a 'city,country' label and the manager's name."""
    sales = (db["payment"].join(_rented(db, "item_store"), "rental_id")
             .groupBy(F.col("item_store").alias("store_id")).agg(F.sum("amount").alias("total_sales")))
    g = _geo(db).select("address_id", "city", "country")
    mgr = db["staff"].select(F.col("staff_id").alias("__mgr"), "first_name", "last_name")
    s = db["store"]
    return (s.join(g, "address_id").join(mgr, s["manager_staff_id"] == mgr["__mgr"])
            .join(sales, "store_id")
            .select("store_id", F.concat_ws(",", "city", "country").alias("store"),
                    F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("manager"),
                    "total_sales"))


# ------------------------------------------------------------ listings

def contact_list(db: Db) -> DataFrame:
    """Customers and staff with full name and address; customers carry an
    'active' note."""
    g = _geo(db).select("address_id", "address", F.col("postal_code").alias("zip_code"), "phone",
                        "city", "country")
    cust = (db["customer"].join(g, "address_id")
            .select(F.lit("customer").alias("party"), F.col("customer_id").alias("id"),
                    F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
                    "address", "zip_code", "phone", "city", "country",
                    F.when(F.col("activebool"), "active").otherwise("").alias("notes"),
                    F.col("store_id").alias("sid")))
    staff = (db["staff"].join(g, "address_id")
             .select(F.lit("staff").alias("party"), F.col("staff_id").alias("id"),
                     F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
                     "address", "zip_code", "phone", "city", "country",
                     F.lit(None).cast("string").alias("notes"), F.col("store_id").alias("sid")))
    return cust.unionByName(staff)


def film_list(db: Db, proper_case: bool = False) -> DataFrame:
    """A row per film and category with its cast; films without actors drop out.
    ``proper_case`` capitalizes the actor names."""
    a = db["actor"]
    first, last = F.col("first_name"), F.col("last_name")
    if proper_case:
        first, last = F.initcap(first), F.initcap(last)
    cast_names = (db["film_actor"].join(a, "actor_id")
                  .select("film_id", F.concat(first, F.lit(" "), last).alias("actor")))
    cast_lists = group_concat(cast_names, ["film_id"], "actor", ", ", distinct=False, name="actors")
    fc = db["film_category"].join(db["category"], "category_id").select(
        "film_id", F.col("name").alias("category"))
    return (db["film"].join(fc, "film_id").join(cast_lists, "film_id")
            .select(F.col("film_id").alias("fid"), "title", "description", "category",
                    F.col("rental_rate").alias("price"), "length", "rating", "actors"))


def actor_info(db: Db) -> DataFrame:
    """Per actor, 'category: title, title' texts joined with '; ', NULL without films.

    Titles are grouped per (actor, category) first, so no group is larger than
    one actor's films in one category.
    """
    fc = db["film_category"].join(db["category"], "category_id").select(
        "film_id", F.col("name").alias("category"))
    titled = (db["film_actor"].join(db["film"].select("film_id", "title"), "film_id")
              .join(fc, "film_id").select("actor_id", "category", "title"))
    per_cat = group_concat(titled, ["actor_id", "category"], "title", ", ", distinct=True,
                           name="titles")
    labelled = per_cat.select("actor_id", "category",
                              F.concat(F.col("category"), F.lit(": "), F.col("titles")).alias("entry"))
    info = group_concat(labelled, ["actor_id"], "entry", "; ", name="film_info")
    return (db["actor"].join(info, "actor_id", "left")
            .select("actor_id", "first_name", "last_name", "film_info"))


# ----------------------------------------------------------- inventory

def _open_rentals(db: Db) -> DataFrame:
    return db["rental"].where(F.col("return_date").isNull())


def inventory_in_stock(db: Db) -> DataFrame:
    """An item is in stock unless one of its rentals has no return date."""
    out = _open_rentals(db).select("inventory_id").distinct().withColumn("__out", F.lit(True))
    return (db["inventory"].select("inventory_id", "film_id", "store_id")
            .join(out, "inventory_id", "left")
            .select("inventory_id", "film_id", "store_id",
                    F.col("__out").isNull().alias("in_stock")))


def film_stock(db: Db, film_ids: list[int] | None = None, store_ids: list[int] | None = None,
               in_stock: bool | None = None) -> DataFrame:
    """Copies of films at stores, in or out of stock (all films and stores by default)."""
    s = inventory_in_stock(db)
    if film_ids is not None:
        s = s.where(F.col("film_id").isin(film_ids))
    if store_ids is not None:
        s = s.where(F.col("store_id").isin(store_ids))
    if in_stock is not None:
        s = s.where(F.col("in_stock") == in_stock)
    return s


def inventory_holder(db: Db) -> DataFrame:
    """The customer holding each item (latest open rental first), else NULL."""
    holder = (_open_rentals(db).groupBy("inventory_id")
              .agg(F.max_by("customer_id", F.struct("rental_date", "rental_id")).alias("customer_id")))
    return db["inventory"].select("inventory_id").join(holder, "inventory_id", "left")


def customer_balance(db: Db, as_of: dt.date) -> DataFrame:
    """Rental fees plus one per whole overdue day minus payments, up to ``as_of``.

    An unreturned item adds no late fee; missing sums count as 0.
    """
    day = F.lit(as_of)
    f = db["film"].select("film_id", "rental_rate", "rental_duration")
    rentals = (db["rental"].where(F.to_date("rental_date") <= day)
               .join(db["inventory"].select("inventory_id", "film_id"), "inventory_id")
               .join(f, "film_id"))
    held_days = F.timestamp_diff("DAY", "rental_date", "return_date")
    overdue = F.greatest(held_days - F.col("rental_duration"), F.lit(0))
    fees = rentals.groupBy("customer_id").agg(
        F.sum("rental_rate").alias("rental_fees"),
        F.sum(F.when(F.col("return_date").isNotNull(), overdue).otherwise(0)).alias("late_fees"))
    paid = (db["payment"].where(F.to_date("payment_date") <= day).groupBy("customer_id")
            .agg(F.sum("amount").alias("payments")))
    return (db["customer"].select("customer_id").join(fees, "customer_id", "left")
            .join(paid, "customer_id", "left")
            .select("customer_id",
                    (F.coalesce("rental_fees", F.lit(0)) + F.coalesce("late_fees", F.lit(0))
                     - F.coalesce("payments", F.lit(0))).alias("balance")))


def rewards_report(db: Db, min_count: int, min_amount: float, as_of: dt.date) -> DataFrame:
    """Customers strictly above both thresholds in the calendar month three
    months before ``as_of``."""
    if min_count <= 0 or min_amount <= 0:
        raise ValueError("thresholds must be greater than zero")
    start = F.trunc(F.add_months(F.lit(as_of), -3), "month")
    end = F.last_day(start)
    month = db["payment"].where((F.to_date("payment_date") >= start)
                                & (F.to_date("payment_date") <= end))
    winners = (month.groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("amount"))
               .where((F.col("purchases") > min_count) & (F.col("amount") > min_amount)))
    return db["customer"].join(winners, "customer_id", "left_semi")


# ------------------------------------------------------- table behaviour

def stamp_updates(target: DataFrame, batch: DataFrame, key: list[str], update_cols: list[str],
                  as_of: dt.datetime, stamp: str = "last_update") -> DataFrame:
    """Upsert ``batch`` into ``target`` and set ``stamp`` on every row the batch
    touched, as an update trigger would; untouched rows keep their stamp."""
    cols = [c for c in target.columns if c != stamp]
    merged = upsert(target.select(*cols), batch.select(*cols), key, update_cols, [F.lit(0)])
    touched = batch.select(*key).distinct().withColumn("__touched", F.lit(True))
    previous = target.select(*key, F.col(stamp).alias("__old"))
    return (merged.join(touched, key, "left").join(previous, key, "left")
            .select(*cols, F.when(F.col("__touched"), F.lit(as_of).cast("timestamp"))
                    .otherwise(F.col("__old")).alias(stamp)))


def cascade_keys(child: DataFrame, fk: str, key_changes: DataFrame,
                 parent_deletes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Carry parent key changes (old_key, new_key) to child rows (ON UPDATE
    CASCADE) and report parent deletes that child rows block (ON DELETE RESTRICT).

    Returns (updated child rows, blocked deletes with the number of blocking rows).
    """
    changes = key_changes.select(F.col("old_key").alias("__old"), F.col("new_key").alias("__new"))
    updated = (child.join(changes, child[fk] == changes["__old"], "left")
               .withColumn(fk, F.coalesce(F.col("__new"), F.col(fk))).drop("__old", "__new"))
    refs = child.groupBy(F.col(fk).alias("key")).agg(F.count(F.lit(1)).alias("blocking_rows"))
    blocked = parent_deletes.select(F.col("key")).join(refs, "key")
    return updated, blocked

