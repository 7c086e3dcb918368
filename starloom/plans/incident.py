"""Police incidents: flatten nested documents, build dimensions and the outcome fact.

Forces, officers and neighbourhoods arrive as nested documents (structs and
arrays of structs).  They are flattened with ``explode``/``posexplode`` and
field access, never with per-row Python.  Crimes and outcomes come from the
record feed (``streaming.feed``) and meet in the outcome fact.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from starloom.functions.dates import month_text_to_date
from starloom.functions.text import digits_to_int
from starloom.operators.ids import unique_id
from starloom.operators.reshape import drop_empty_rows, explode_child, flatten_struct

CONTACT_FIELDS = ["address", "e-messaging", "email", "facebook", "fax", "rss", "telephone",
                  "twitter", "website", "youtube"]
LOCATION_FIELDS = ["name", "address", "description", "latitude", "longitude", "postcode", "type"]
CRIME_TUPLE = ["id", "persistent_id", "category", "context", "location_type", "date", "latitude",
               "longitude", "street_name"]
FACT_TUPLE = ["outcome", "date", "crime_id", "neighborhood_id", "force_id"]


def dim_forces(forces: DataFrame) -> DataFrame:
    """A row per force and engagement method; a force without methods keeps one row."""
    return (explode_child(forces, ["id", "name", "telephone", "url"], "engagement_methods", "m",
                          keep_empty=True)
            .select("id", "name", "telephone", "url",
                    F.col("m.title").alias("engagement_method_title"),
                    F.col("m.url").alias("engagement_method_url")))


CHANNELS = ["facebook", "twitter", "youtube", "instagram", "flickr", "rss", "email alerts"]


def force_contact_channels(forces: DataFrame) -> DataFrame:
    """A row per force with the address of each online channel, from the first method
    of that title which has one."""
    def url(channel: str) -> Column:
        named = F.filter("engagement_methods", lambda m: (F.lower(F.trim(m["title"])) == channel) & (m["url"] != ""))
        return F.get(named, F.lit(0))["url"].alias(channel.replace(" ", "_"))

    return forces.select(F.col("id").alias("force_id"), "name", *[url(c) for c in CHANNELS])


def senior_officers(officers: DataFrame) -> DataFrame:
    """Officers with contact fields lifted out of the contact record; bio dropped."""
    flat = flatten_struct(officers, {f: f"contact_details.{f}"
                                     for f in ("email", "telephone", "twitter", "website")},
                          keep=["force_id", "name", "rank"])
    return unique_id(flat, "officer_id")


def dim_neighborhoods(hoods: DataFrame) -> DataFrame:
    """Neighbourhoods keyed by (force_id, id) with contacts, population and centre."""
    contacts = [F.col("contact_details").getField(f).alias(f.replace("-", "_"))
                for f in CONTACT_FIELDS]
    return hoods.select(
        "force_id", "id", "name", digits_to_int("population").alias("population"), *contacts,
        F.col("centre.latitude").try_cast("double").alias("centre_latitude"),
        F.col("centre.longitude").try_cast("double").alias("centre_longitude"))


def neighborhood_locations(hoods: DataFrame) -> DataFrame:
    """A row per listed location that has any of its seven fields set."""
    children = explode_child(hoods.withColumnRenamed("id", "neighborhood_id"),
                             ["force_id", "neighborhood_id"], "locations", "l")
    return (drop_empty_rows(children, [F.col("l").getField(f) for f in LOCATION_FIELDS])
            .select("force_id", "neighborhood_id", F.col("l.address").alias("address"),
                    F.col("l.latitude").try_cast("double").alias("latitude"),
                    F.col("l.longitude").try_cast("double").alias("longitude"),
                    F.col("l.name").alias("location_name"), F.col("l.postcode").alias("postcode"),
                    F.col("l.type").alias("type")))


def neighborhood_boundaries(hoods: DataFrame) -> DataFrame:
    """A row per boundary vertex with its ring position; repeated vertices kept."""
    return (explode_child(hoods.withColumnRenamed("id", "neighborhood_id"),
                          ["force_id", "neighborhood_id"], "boundary", "p", position="vertex")
            .select("force_id", "neighborhood_id", F.col("vertex").cast("int"),
                    F.col("p.latitude").try_cast("double").alias("latitude"),
                    F.col("p.longitude").try_cast("double").alias("longitude")))


def profile_fields(df: DataFrame) -> DataFrame:
    """For each leaf field of a nested schema: how many values exist and how many are
    filled (not NULL).  Struct fields are 'parent.child', array element fields
    'array[].child' and plain array elements 'array[]'.  One aggregation pass
    computes every count."""
    specs: list[tuple[str, F.Column, F.Column]] = []

    def walk(prefix: str, col: F.Column, dtype, in_array: F.Column | None):
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(f"{prefix}.{f.name}" if prefix else f.name, col.getField(f.name) if prefix
                     else F.col(f"`{f.name}`"), f.dataType, in_array)
        elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType) \
                and in_array is None:
            for f in dtype.elementType.fields:
                name = f"{prefix}[].{f.name}"
                walk_elem(name, col, f.name, f.dataType)
        elif isinstance(dtype, ArrayType) and in_array is None:
            sizes = F.when(col.isNull(), 0).otherwise(F.size(col))
            filled = F.when(col.isNull(), 0).otherwise(F.size(F.filter(col, lambda e: e.isNotNull())))
            specs.append((f"{prefix}[]", F.sum(sizes.cast("long")), F.sum(filled)))
        else:
            specs.append((prefix, F.count(F.lit(1)), F.count(col)))

    def walk_elem(name: str, arr: F.Column, field: str, dtype):
        total = F.sum(F.when(arr.isNull(), 0).otherwise(F.size(arr)).cast("long"))
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                sub = F.sum(F.when(arr.isNull(), 0).otherwise(F.size(F.filter(
                    arr, lambda e: e.getField(field).getField(f.name).isNotNull()))))
                specs.append((f"{name}.{f.name}", total, sub))
            return
        filled = F.sum(F.when(arr.isNull(), 0).otherwise(
            F.size(F.filter(arr, lambda e: e.getField(field).isNotNull()))))
        specs.append((name, total, filled))

    walk("", None, df.schema, None)
    aggs = []
    for i, (_, total, filled) in enumerate(specs):
        aggs += [total.cast("bigint").alias(f"t{i}"), filled.cast("bigint").alias(f"f{i}")]
    counts = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("field"), F.col(f"t{i}").alias("total"),
                                        F.col(f"f{i}").alias("filled"))
                               for i, (name, _, _) in enumerate(specs)]))
    return counts.select(rows.alias("r")).select("r.field", "r.total", "r.filled")


# ----------------------------------------------------------------- warehouse

def crime_tuples(stream_crimes: DataFrame) -> DataFrame:
    """The crime dimension's columns, month text turned into the first day of the month."""
    return stream_crimes.select("id", "persistent_id", "category", "context", "location_type",
                                month_text_to_date("month").alias("date"), "latitude",
                                "longitude", "street_name")


def dim_crimes(stream_crimes: DataFrame) -> DataFrame:
    """Distinct crimes (whole-tuple equality, NULL equal to NULL)."""
    return crime_tuples(stream_crimes).distinct()


def dim_month(stream_crimes: DataFrame, stream_outcomes: DataFrame) -> DataFrame:
    """Every month named by a crime or an outcome, with its year and month number."""
    months = (stream_crimes.select(month_text_to_date("month").alias("date"))
              .union(stream_outcomes.select(month_text_to_date("date").alias("date")))
              .where(F.col("date").isNotNull()).distinct())
    return months.select("date", F.year("date").alias("year"), F.month("date").alias("month"))


def fact_rows(stream_crimes: DataFrame, stream_outcomes: DataFrame, hoods: DataFrame) -> DataFrame:
    """Distinct (outcome, date, crime, neighbourhood, force) tuples with a ``matched`` flag.

    Both sides are reduced to the distinct columns the fact keeps before the
    join, so the join emits no more pairs than the fact has rows, even for a
    persistent id shared by many crimes (the empty id).
    """
    c = stream_crimes.select("persistent_id", F.col("id").alias("crime_id"),
                             "neighborhood_id").distinct()
    o = (stream_outcomes.where(F.col("persistent_id").isNotNull())
         .select(F.col("persistent_id").alias("__pid"), F.col("category_name").alias("outcome"),
                 month_text_to_date("date").alias("date")).distinct())
    h = hoods.select(F.col("id").alias("__hid"), "force_id").distinct()
    joined = (c.join(o, c["persistent_id"] == o["__pid"], "left")
              .join(h, F.col("neighborhood_id") == h["__hid"]))
    return (joined.select("outcome", "date", "crime_id", "neighborhood_id", "force_id",
                          F.col("__pid").isNotNull().alias("matched"))
            .distinct())


def fact_outcomes(stream_crimes: DataFrame, stream_outcomes: DataFrame,
                  hoods: DataFrame) -> DataFrame:
    """Each crime with each of its outcomes in its neighbourhood and force; a crime
    without outcomes keeps one row with NULL outcome and date."""
    rows = fact_rows(stream_crimes, stream_outcomes, hoods).select(*FACT_TUPLE).distinct()
    return unique_id(rows, "outcome_id")


def settle_placeholders(rows: DataFrame) -> DataFrame:
    """Drop the no-outcome placeholder of every crime that has an outcome row.

    One pass: a window over each crime's rows (bounded by its outcomes)
    tells whether any of them matched an outcome.
    """
    any_match = F.max(F.col("matched").cast("int")).over(Window.partitionBy("crime_id"))
    return (rows.withColumn("__any", any_match)
            .where(F.col("matched") | (F.col("__any") == 0))
            .select(*FACT_TUPLE).distinct())


def outcome_delay(stream_crimes: DataFrame, stream_outcomes: DataFrame, hoods: DataFrame) -> DataFrame:
    """Per force and crime category: cases, answered cases, and the mean number of
    calendar months from a case's first month to its first outcome.  Both sides are
    reduced to one row per case before they meet."""
    answers = (fact_rows(stream_crimes, stream_outcomes, hoods).groupBy("force_id", "crime_id")
               .agg(F.min("date").alias("answered")))
    opened = (crime_tuples(stream_crimes).groupBy(F.col("id").alias("crime_id"), "category")
              .agg(F.min("date").alias("opened")))
    months = ((F.year("answered") - F.year("opened")) * 12 + F.month("answered") - F.month("opened"))
    return (answers.join(opened, "crime_id").groupBy("force_id", "category")
            .agg(F.count(F.lit(1)).alias("crimes"), F.count("answered").alias("answered"),
                 F.avg(months).alias("mean_months")))


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))


def locate_crimes(stream_crimes: DataFrame, hoods: DataFrame, cell: float = 0.02) -> DataFrame:
    """Neighbourhoods whose boundary encloses each distinct crime position.

    Grids of ``cell`` degrees, twice that, four times that and so on lie over the
    map.  A boundary goes to the first grid whose cells are as wide as the
    boundary, where it touches four cells at most, whatever its size; a position
    goes to its cell in each grid that has boundaries.  So a position meets only
    the boundaries near it; then a ray to the east must cross the boundary an odd
    number of times.
    """
    ring = F.filter(F.transform("boundary", lambda p: F.struct(
        p["longitude"].try_cast("double").alias("x"), p["latitude"].try_cast("double").alias("y"))),
        lambda p: _finite(p["x"]) & _finite(p["y"]))
    ahead = F.concat(F.slice("ring", 2, F.greatest(F.size("ring"), F.lit(1))), F.slice("ring", 1, 1))

    def ends(axis: str) -> tuple[Column, Column]:
        values = F.transform("ring", lambda p: p[axis])
        return F.array_min(values), F.array_max(values)

    def cells(axis: str) -> Column:
        low, high = ends(axis)
        return F.explode(F.sequence(F.floor(low / F.col("width")), F.floor(high / F.col("width"))))

    extent = F.greatest(*[high - low for low, high in map(ends, "xy")])
    width = cell * F.pow(F.lit(2.0), F.greatest(F.ceil(F.log2(extent / cell)), F.lit(0)))
    areas = (hoods.dropDuplicates(["force_id", "id"])
             .select("force_id", F.col("id").alias("neighborhood_id"), ring.alias("ring"))
             .withColumn("sides", F.zip_with("ring", ahead, lambda a, b: F.struct(a.alias("a"), b.alias("b"))))
             .where(F.size("ring") > 0).withColumn("width", F.coalesce(width, F.lit(cell)))
             .withColumn("cx", cells("x")).withColumn("cy", cells("y")).drop("ring"))
    points = (stream_crimes.where(_finite(F.col("latitude")) & _finite(F.col("longitude")))
              .select(F.col("id").alias("crime_id"), "latitude", "longitude").distinct()
              .withColumn("widths", areas.agg(F.collect_set("width")).scalar())
              .withColumn("width", F.explode("widths")).drop("widths")
              .withColumn("cx", F.floor(F.col("longitude") / F.col("width")))
              .withColumn("cy", F.floor(F.col("latitude") / F.col("width"))))
    x, y = F.col("longitude"), F.col("latitude")
    crossed = F.filter("sides", lambda s: ((s["a"]["y"] > y) != (s["b"]["y"] > y)) & (
        x < s["a"]["x"] + F.try_divide((s["b"]["x"] - s["a"]["x"]) * (y - s["a"]["y"]), s["b"]["y"] - s["a"]["y"])))
    return (points.join(areas, ["width", "cx", "cy"]).where(F.size(crossed) % 2 == 1)
            .select("crime_id", "latitude", "longitude", "force_id", "neighborhood_id"))
