"""Entity resolution for customers whose only key is their name.

Matching works on *profiles*: a raw name, a birth year (order year minus age) and a city.

1. A rare name is treated as a typo of a more frequent name that is one edit away and has the same
   city or, if the city is missing, the same birth year. A short name must match on both and be
   much rarer.
2. Profiles with the same canonical name and city, born at most a year apart, form one *residence*.
3. A residence with regular purchases is a *home*. Among homes with the same name and birth year,
   consecutive ones are a relocation, while concurrent ones belong to different customers.
4. Any other residence is linked to the best match with that name and birth year, or by name if the
   age is missing. Each links to only one match, so it cannot merge two customers who share a name.

Each match depends only on the order lines of the names involved, never on table size. There are no
pairwise comparisons: each residence emits at most one edge, and customers are the connected
components. Order lines are pre-aggregated, so window partitions are bounded by the distinct cities,
ages and years, regardless of how many lines a name has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnull,
    lag,
    last,
    md5,
    row_number,
    size,
    struct,
    to_json,
    when,
)

from tillhouse.functions.text import spelling_key
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import with_unique_id
from tillhouse.operators.rollups import sums
from tillhouse.sources.inputs import read_clean
from tillhouse.sources.workspace import materialize

# Lowercase names used for anonymous customers.
PLACEHOLDER_NAMES = ("", "walk-in customer")

_PROFILE_COLUMNS = ("customer_name", "birth_year", "city")
_MAX_AGE = 120

# An order year further than this from all others for a name is a typo and yields no birth year.
_BIRTH_YEAR_TOLERANCE = 6

# Below this length, a one-letter difference usually means a different name rather than a typo.
_SHORT_NAME_LENGTH = 6

# A name or city counts as regular with at least _REGULAR_DAYS purchase days, unless another is
# at least _MUCH_MORE times as frequent.
_REGULAR_DAYS, _MUCH_MORE = 3, 4

# Number of days a relocating customer's purchases in the two cities may overlap.
_RELOCATION_WINDOW_DAYS = 30


def resolve_customers(
    silver: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_NAMES
) -> DataFrame:
    """Return ``lines`` and the resolved customer per ``customer_name``, ``birth_year`` and ``city``.

    ``customer_id`` and ``preferred_name`` come from the customer's profile with the most lines.
    Both are null for placeholder names, so counting distinct IDs gives the number of real customers.
    """
    profiles = materialize(
        _with_residence_node(_with_canonical_name(_build_profiles(silver)))
    )
    is_anonymous = col("name").isin(*placeholders) | col("intended").isin(*placeholders)
    named_profiles = profiles.where(~is_anonymous)
    linked = named_profiles.join(
        connected_components(_build_match_edges(named_profiles)), "node", "left"
    )
    members = materialize(linked.withColumn("component", coalesce("component", "node")))

    primary = F.min(struct(-col("lines"), struct(*_PROFILE_COLUMNS).alias("main")))[
        "main"
    ]
    customers = members.groupBy("component").agg(
        md5(to_json(primary)).alias("customer_id"),
        primary["customer_name"].alias("preferred_name"),
    )
    return (
        lookup(members, materialize(customers), ["component"])
        .unionByName(profiles.where(is_anonymous), allowMissingColumns=True)
        .select(*_PROFILE_COLUMNS, "lines", "customer_id", "preferred_name")
    )


def _activity_aggregates() -> list:
    """Return aggregate expressions for total ``lines``, purchase ``days`` and the date range."""
    date_range = (
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    return [*sums(["lines", "days"]), *date_range]


def _build_profiles(silver: DataFrame) -> DataFrame:
    """Build profiles with a unique ID, activity metrics, and normalized ``name`` and ``town``."""
    age = when(
        col("customer_age").between(1, _MAX_AGE), col("customer_age").cast("int")
    )
    name_window = Window.partitionBy("name")
    year_window = Window.partitionBy("name", "year")
    has_nearby_year = expr(
        f"exists(years, y -> abs(y - year) BETWEEN 1 AND {_BIRTH_YEAR_TOLERANCE})"
    )
    is_valid_year = has_nearby_year | (col("year") == col("main_year"))
    profiles = (
        silver.groupBy("customer_name", "city", "year", age.alias("age"))
        .agg(
            count("*").alias("lines"),
            size(collect_set("order_date")).alias("days"),
            F.min("order_date").alias("first_day"),
            F.max("order_date").alias("last_day"),
        )
        .withColumn("name", spelling_key("customer_name"))
        .repartition("name")
        .withColumn("year_lines", F.sum("lines").over(year_window))
        .withColumn(
            "main_year", F.max(struct("year_lines", "year")).over(name_window)["year"]
        )
        .withColumn("years", collect_set("year").over(name_window))
        .withColumn("birth_year", when(is_valid_year, col("year") - col("age")))
        .groupBy("name", *_PROFILE_COLUMNS)
        .agg(*_activity_aggregates())
        .withColumns(
            {f"name_{n}": F.sum(n).over(name_window) for n in ("lines", "days")}
        )
        .withColumn("town", when(col("city").isNotNull(), spelling_key("city")))
    )
    return with_unique_id(profiles, _PROFILE_COLUMNS, "profile")


def _with_canonical_name(profiles: DataFrame) -> DataFrame:
    """Add the canonical name as ``intended``: the typo correction if any, else the profile's name.

    Two names that differ by one deletion, insertion, substitution or transposition become equal
    when at most one letter is deleted from each, so deletion variants serve as blocking keys. A
    profile is a candidate in every scope, but looks up corrections only in the one applicable to it.
    """
    is_short = f"length(name) < {_SHORT_NAME_LENGTH}"
    scopes = f"""inline(array_compact(array(
        struct(xxhash64(1, birth_year) AS scope, town IS NULL AS seeks),
        struct(xxhash64(2, town) AS scope, town IS NOT NULL AND NOT {is_short} AS seeks),
        if(length(name) <= {_SHORT_NAME_LENGTH} AND town IS NOT NULL,
            struct(xxhash64(3, town, birth_year) AS scope, {is_short} AS seeks), NULL))))"""
    blocking_key = "xxhash64(scope, concat(left(name, gap), substring(name, gap + 2)))"
    frequency_rank = struct((-col("name_lines")).alias("minus_lines"), "name")
    is_rare = f"""-best.minus_lines >= {_MUCH_MORE} * name_lines
        OR name_days < {_REGULAR_DAYS} AND has_town AND NOT {is_short}"""
    corrections = (
        profiles.selectExpr("*", "town IS NOT NULL AS has_town", scopes)
        .withColumn("gap", expr("explode(sequence(0, length(name)))"))
        .withColumn(
            "best", F.min(frequency_rank).over(Window.partitionBy(expr(blocking_key)))
        )
        .where(f"seeks AND best.name != name AND ({is_rare})")
        .groupBy("profile")
        .agg(F.min("best")["name"].alias("intended"))
    )
    corrected = profiles.join(corrections, "profile", "left")
    return corrected.withColumn("intended", coalesce("intended", "name"))


def _with_residence_node(profiles: DataFrame) -> DataFrame:
    """Add ``node``, which identifies each residence by the ID of its first profile."""
    age_window = Window.partitionBy("intended", "town").orderBy("birth_year", "profile")
    is_close_in_age = col("birth_year") - lag("birth_year").over(age_window) <= 1
    both_ages_missing = isnull("birth_year") & (row_number().over(age_window) > 1)
    start_profile = when(is_close_in_age | both_ages_missing, None).otherwise(
        col("profile")
    )
    with_starts = profiles.withColumn("node", start_profile)
    return with_starts.withColumn(
        "node", last("node", ignorenulls=True).over(age_window)
    )


def _build_match_edges(profiles: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) between a customer's residences within each canonical name."""
    birth_year = F.max(struct("lines", "birth_year"))["birth_year"].alias("birth_year")
    name_window = Window.partitionBy("intended")
    town_window = Window.partitionBy("intended", "town")
    birth_year_window = Window.partitionBy("intended", "birth_year")
    is_age_missing = isnull("birth_year")
    days = col("days")
    match_rank = struct(
        is_age_missing, isnull("town"), -days, "birth_year", "town", "node"
    )
    is_regular = (days >= _REGULAR_DAYS) & (
        days * _MUCH_MORE > F.max(days).over(birth_year_window)
    )
    best_match = coalesce(
        when(~is_age_missing, F.min(match_rank).over(birth_year_window)),
        F.min(when(~is_age_missing, match_rank)).over(town_window),
        F.min(match_rank).over(name_window),
    )
    residences = (
        profiles.repartition("intended")
        .groupBy("intended", "town", "node")
        .agg(birth_year, *_activity_aggregates())
        .withColumn("is_home", is_regular & ~is_age_missing & col("town").isNotNull())
        .withColumn("likeliest", best_match["node"])
    )

    move_out_day = f"greatest(first_day + 1, last_day - {_RELOCATION_WINDOW_DAYS})"
    events = residences.selectExpr(
        "*", f"stack(2, first_day, true, {move_out_day}, false) (day, begins)"
    )
    home_window = Window.partitionBy("intended", "birth_year", "is_home")
    event_window = home_window.orderBy("day", "begins", "town")
    previous_home = lag(when(~col("begins"), col("node"))).over(event_window)
    target_node = when(col("is_home"), previous_home).otherwise(col("likeliest"))
    edges = events.select("begins", col("node").alias("a"), target_node.alias("b"))
    return edges.where("begins AND a != b").drop("begins")


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities, handling typos and different customers who share a name."""
    return resolve_customers(read_clean(spark, data_dir))
