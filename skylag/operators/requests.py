"""Answers to logged route lookups and airport searches, and views of that traffic.

Both logs are large (a share of the flight volume) and skewed: one hub
route draws a tenth of all route requests, and a few short search terms
dominate the search box. The designs below therefore never join the raw
log against the raw flight table:

* route requests are joined to per-route statistics (one row per route,
  aggregated map-side first); AQE sizes the join at run time and splits a
  hot route's partition when it is skewed;
* searches are answered once per distinct lower-cased term through an
  equi-join with a substring index of the directory labels, then the
  answers (at most ten per term) are joined back to the searches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.functions import measures as M
from skylag.operators import airports as A
from skylag.operators import routes as R

def normalized_requests(requests: DataFrame) -> DataFrame:
    """Requests with typed codes stripped and upper-cased, and whether both are present."""
    o = M.normalize_code_col(F.col("origem"))
    d = M.normalize_code_col(F.col("destino"))
    return requests.select(
        "*",
        o.alias("origin"),
        d.alias("dest"),
        (o.isNotNull() & (o != "") & d.isNotNull() & (d != "")).alias("valid"),
    )


def known_routes(flights: DataFrame) -> DataFrame:
    """Distinct directed routes present in the flight table."""
    return (
        flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
        .groupBy("origin", "dest")
        .agg(F.lit(True).alias("has_history"))
    )


def route_answer_stats(flights: DataFrame) -> DataFrame:
    """Statistics of every route with both codes known, as a lookup answers them."""
    return (
        flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
        .groupBy("origin", "dest")
        .agg(*R.route_aggregates())
        .select("origin", "dest", *R.route_measures())
        .withColumn("_found", F.lit(True))
    )


def answer_route_requests(requests: DataFrame, stats: DataFrame) -> DataFrame:
    """Requests joined to precomputed route statistics (works on a stream as well)."""
    req = normalized_requests(requests).select("request_id", "origin", "dest", "valid")
    on = (req["origin"] == stats["origin"]) & (req["dest"] == stats["dest"]) & req["valid"]
    joined = req.join(stats, on, "left")
    status = (
        F.when(~req["valid"], "invalid")
        .when(stats["_found"].isNull(), "no_flights")
        .otherwise("ok")
    )
    return joined.select(
        "request_id",
        req["origin"],
        req["dest"],
        status.alias("status"),
        *[stats[c] for c in R.ROUTE_STAT_COLUMNS],
    )


def route_request_answers(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Every logged route request with its status and, when answered, its route statistics."""
    return answer_route_requests(requests, route_answer_stats(flights)).orderBy("request_id")


ROUTE_REQUEST_ANSWERS_SQL = f"""
WITH q AS (
  SELECT request_id,
         upper(regexp_replace(origem, '^\\s+|\\s+$', '', 'g')) AS origin,
         upper(regexp_replace(destino, '^\\s+|\\s+$', '', 'g')) AS dest
  FROM route_requests
), s AS ({R.ROUTE_RISK_TABLE_SQL})
SELECT q.request_id, q.origin, q.dest,
       CASE WHEN q.origin IS NULL OR q.origin = '' OR q.dest IS NULL OR q.dest = '' THEN 'invalid'
            WHEN s.flights IS NULL THEN 'no_flights' ELSE 'ok' END AS status,
       s.flights, s.dep_late_pct, s.arr_late_pct, s.avg_positive_dep_delay, s.cancel_pct, s.risk_band
FROM q LEFT JOIN s ON s.origin = q.origin AND s.dest = q.dest
ORDER BY q.request_id
"""


def route_month_request_answers(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Every route request answered from its route's history in the requested travel month.

    The typed travel date (``YYYY-MM-DD`` or ``DD/MM/YYYY``) selects the
    calendar month; requests are joined to per (route, month) statistics,
    aggregated map-side first. status is invalid (blank code), no_date
    (the date cannot be read), no_flights (no flights on that route in that
    month) or ok; the measures are NULL unless ok.
    """
    stats = (
        flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull() & F.col("flight_month").isNotNull())
        .groupBy("origin", "dest", "flight_month")
        .agg(*R.route_aggregates())
        .select("origin", "dest", "flight_month", *R.route_measures())
        .withColumn("_found", F.lit(True))
    )
    parsed = F.coalesce(*[F.try_to_date(M.strip_ws(F.col("data")), fmt) for fmt in TRAVEL_DATE_FORMATS])
    req = normalized_requests(requests).select(
        "request_id", "origin", "dest", "valid",
        parsed.alias("travel_date"), F.month(parsed).cast("bigint").alias("travel_month"),
    )
    on = (
        (req["origin"] == stats["origin"])
        & (req["dest"] == stats["dest"])
        & (req["travel_month"] == stats["flight_month"])
        & req["valid"]
    )
    status = (
        F.when(~req["valid"], "invalid")
        .when(req["travel_month"].isNull(), "no_date")
        .when(stats["_found"].isNull(), "no_flights")
        .otherwise("ok")
    )
    return (
        req.join(stats, on, "left")
        .select(
            "request_id", req["origin"], req["dest"], "travel_date", "travel_month",
            status.alias("status"), *[stats[c] for c in R.ROUTE_STAT_COLUMNS],
        )
        .orderBy("request_id")
    )


ROUTE_MONTH_REQUEST_ANSWERS_SQL = f"""
WITH q AS (
  SELECT request_id,
         upper(regexp_replace(origem, '^\\s+|\\s+$', '', 'g')) AS origin,
         upper(regexp_replace(destino, '^\\s+|\\s+$', '', 'g')) AS dest,
         coalesce(try_strptime(regexp_replace(data, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d'),
                  try_strptime(regexp_replace(data, '^\\s+|\\s+$', '', 'g'), '%d/%m/%Y'))::DATE AS travel_date
  FROM route_requests
), s AS ({R.ROUTE_MONTH_RISK_TABLE_SQL})
SELECT q.request_id, q.origin, q.dest, q.travel_date, CAST(month(q.travel_date) AS BIGINT) AS travel_month,
       CASE WHEN q.origin IS NULL OR q.origin = '' OR q.dest IS NULL OR q.dest = '' THEN 'invalid'
            WHEN q.travel_date IS NULL THEN 'no_date'
            WHEN s.flights IS NULL THEN 'no_flights' ELSE 'ok' END AS status,
       s.flights, s.dep_late_pct, s.arr_late_pct, s.avg_positive_dep_delay, s.cancel_pct, s.risk_band
FROM q LEFT JOIN s ON s.origin = q.origin AND s.dest = q.dest AND s.flight_month = month(q.travel_date)
     AND NOT (q.origin IS NULL OR q.origin = '' OR q.dest IS NULL OR q.dest = '')
ORDER BY q.request_id
"""


def request_outcomes_daily(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Requests per calendar day (as stored, no zone shift) and outcome."""
    req = normalized_requests(requests).select(
        F.to_date("requested_at").alias("day"), "origin", "dest", "valid"
    )
    joined = req.join(known_routes(flights), ["origin", "dest"], "left")
    status = (
        F.when(~F.col("valid"), "invalid")
        .when(F.col("has_history").isNull(), "no_flights")
        .otherwise("ok")
    )
    return (
        joined.groupBy("day", status.alias("status"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .orderBy("day", "status")
    )


REQUEST_OUTCOMES_DAILY_SQL = f"""
WITH a AS ({ROUTE_REQUEST_ANSWERS_SQL.replace("ORDER BY q.request_id", "")})
SELECT CAST(r.requested_at AS DATE) AS day, a.status, count(*) AS requests
FROM a JOIN route_requests r USING (request_id)
GROUP BY 1, 2 ORDER BY 1, 2
"""


def popular_requested_routes(requests: DataFrame, flights: DataFrame, k: int = 20) -> DataFrame:
    """The k most requested routes and whether the flight table can answer them."""
    top = (
        normalized_requests(requests)
        .where(F.col("valid"))
        .groupBy("origin", "dest")
        .agg(F.count(F.lit(1)).alias("requests"))
        .orderBy(F.desc("requests"), "origin", "dest")
        .limit(k)
    )
    # k rows: a proven bound, so they are broadcast into the flight scan.
    flown = (
        flights.join(F.broadcast(top.select("origin", "dest")), ["origin", "dest"], "left_semi")
        .groupBy("origin", "dest")
        .agg(F.lit(True).alias("flown"))
    )
    rank = F.row_number().over(Window.orderBy(F.desc("requests"), "origin", "dest"))
    return (
        top.join(F.broadcast(flown), ["origin", "dest"], "left")
        .select(
            rank.alias("request_rank"),
            "origin",
            "dest",
            "requests",
            F.coalesce("flown", F.lit(False)).alias("has_history"),
        )
        .orderBy("request_rank")
    )


def popular_requested_routes_sql(k: int = 20) -> str:
    return f"""
WITH q AS (
  SELECT upper(regexp_replace(origem, '^\\s+|\\s+$', '', 'g')) AS origin,
         upper(regexp_replace(destino, '^\\s+|\\s+$', '', 'g')) AS dest
  FROM route_requests
), g AS (
  SELECT origin, dest, count(*) AS requests FROM q
  WHERE origin IS NOT NULL AND origin <> '' AND dest IS NOT NULL AND dest <> ''
  GROUP BY origin, dest
), f AS (SELECT DISTINCT origin, dest FROM flights)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, g.origin, g.dest) AS INT) AS request_rank,
       g.origin, g.dest, requests, f.origin IS NOT NULL AS has_history
FROM g LEFT JOIN f ON f.origin = g.origin AND f.dest = g.dest
ORDER BY request_rank LIMIT {int(k)}
"""


# Accepted spellings of the travel date typed with a route request.
TRAVEL_DATE_FORMATS = ["yyyy-MM-dd", "dd/MM/yyyy"]

# Longest character gram used to find candidate directory entries for a term.
GRAM = 3


def label_grams(directory: DataFrame) -> DataFrame:
    """Every distinct substring of length 0 to GRAM of each lower-cased label.

    The empty substring indexes every entry, so an empty term matches all
    of them. Rows per entry are bounded by GRAM x label length.
    """
    low = F.lower(F.col("label"))
    positions = F.sequence(F.lit(1), F.greatest(F.length(low), F.lit(1)))
    with_pos = directory.select(
        "airport", "origin_city", "label", low.alias("_lower_label"),
        F.explode(positions).alias("_pos"),
    )
    sizes = F.explode(F.array(*[F.lit(n) for n in range(GRAM + 1)])).alias("_n")
    grams = with_pos.select("*", sizes).select(
        "airport", "origin_city", "label", "_lower_label", "_n",
        F.substring(F.col("_lower_label"), F.col("_pos"), F.col("_n")).alias("_gram"),
    )
    # Keep grams that fit inside the label (near the end they come out shorter).
    return grams.where(F.length("_gram") == F.col("_n")).distinct()


def airport_search_answers(searches: DataFrame, flights: DataFrame, k: int = 10) -> DataFrame:
    """The first k directory matches of every logged search with a non-NULL term.

    Matching runs once per distinct lower-cased term, as an equi-join
    rather than a comparison of every term with every entry: a term is
    looked up by its first GRAM characters in an index of the labels'
    substrings, and only those candidates are checked for containing the
    whole term. The top k per term is a window over that term's matches,
    bounded by the directory size.
    """
    terms = (
        searches.where(F.col("term").isNotNull())
        .select(F.lower("term").alias("_lower_term"))
        .distinct()
    )
    n = F.least(F.length("_lower_term"), F.lit(GRAM))
    keyed = terms.select("_lower_term", n.alias("_n"), F.substring("_lower_term", 1, GRAM).alias("_gram"))
    index = label_grams(A.airport_directory(flights))
    matches = keyed.join(index, ["_n", "_gram"]).where(
        F.col("_lower_label").contains(F.col("_lower_term"))
    )
    per_term = Window.partitionBy("_lower_term").orderBy("airport", "origin_city")
    answers = (
        matches.withColumn("match_rank", F.row_number().over(per_term))
        .where(F.col("match_rank") <= k)
        .select("_lower_term", "match_rank", "airport", "origin_city", "label")
    )
    return (
        searches.where(F.col("term").isNotNull())
        .select("search_id", F.lower("term").alias("_lower_term"))
        .join(answers, "_lower_term", "inner")
        .select("search_id", "match_rank", "airport", "origin_city", "label")
        .orderBy("search_id", "match_rank")
    )


AIRPORT_SEARCH_ANSWERS_SQL = f"""
WITH d AS ({A.AIRPORT_DIRECTORY_SQL.replace("ORDER BY airport, origin_city NULLS FIRST", "")}),
m AS (
  SELECT s.search_id, d.airport, d.origin_city, d.label,
         row_number() OVER (PARTITION BY s.search_id ORDER BY d.airport, d.origin_city NULLS FIRST) AS rn
  FROM airport_searches s JOIN d ON contains(lower(d.label), lower(s.term))
  WHERE s.term IS NOT NULL
)
SELECT search_id, CAST(rn AS INT) AS match_rank, airport, origin_city, label
FROM m WHERE rn <= 10
ORDER BY search_id, match_rank
"""


def session_activity(searches: DataFrame, requests: DataFrame) -> DataFrame:
    """Searches, requests and active time span of each browsing session."""
    s = searches.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("searches"),
        F.min("searched_at").alias("_s_first"),
        F.max("searched_at").alias("_s_last"),
    )
    r = (
        normalized_requests(requests)
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("valid")).alias("valid_requests"),
            F.min("requested_at").alias("_r_first"),
            F.max("requested_at").alias("_r_last"),
        )
    )
    return (
        s.join(r, "session_id", "full_outer")
        .select(
            "session_id",
            F.coalesce("searches", F.lit(0)).alias("searches"),
            F.coalesce("requests", F.lit(0)).alias("requests"),
            F.coalesce("valid_requests", F.lit(0)).alias("valid_requests"),
            F.least("_s_first", "_r_first").alias("first_at"),
            F.greatest("_s_last", "_r_last").alias("last_at"),
        )
        .orderBy("session_id")
    )


SESSION_ACTIVITY_SQL = """
WITH s AS (SELECT session_id, count(*) AS searches, min(searched_at) AS sf, max(searched_at) AS sl
           FROM airport_searches GROUP BY session_id),
r AS (SELECT session_id, count(*) AS requests,
             count(*) FILTER (WHERE nullif(regexp_replace(origem, '^\\s+|\\s+$', '', 'g'), '') IS NOT NULL
                              AND nullif(regexp_replace(destino, '^\\s+|\\s+$', '', 'g'), '') IS NOT NULL) AS vr,
             min(requested_at) AS rf, max(requested_at) AS rl
      FROM route_requests GROUP BY session_id)
SELECT coalesce(s.session_id, r.session_id) AS session_id,
       coalesce(searches, 0) AS searches, coalesce(requests, 0) AS requests,
       CAST(coalesce(vr, 0) AS BIGINT) AS valid_requests,
       least(sf, rf) AS first_at, greatest(sl, rl) AS last_at
FROM s FULL OUTER JOIN r ON s.session_id = r.session_id
ORDER BY 1
"""


def search_term_popularity(searches: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent normalised search terms per search box.

    The per-field ranking is a row_number window filtered to the top k;
    Spark applies that limit on each task before the shuffle, so only k
    terms per field and task reach the final ranking.
    """
    counted = (
        searches.where(F.col("term").isNotNull())
        .groupBy("field", F.lower(M.strip_ws(F.col("term"))).alias("normalized_term"))
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    per_field = Window.partitionBy("field").orderBy(F.desc("searches"), F.asc("normalized_term"))
    return (
        counted.withColumn("term_rank", F.row_number().over(per_field))
        .where(F.col("term_rank") <= k)
        .select("field", "term_rank", "normalized_term", "searches")
        .orderBy("field", "term_rank")
    )


def search_term_popularity_sql(k: int = 20) -> str:
    return f"""
WITH g AS (
  SELECT field, lower(regexp_replace(term, '^\\s+|\\s+$', '', 'g')) AS normalized_term, count(*) AS searches
  FROM airport_searches WHERE term IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY field ORDER BY searches DESC, normalized_term) AS INT) AS term_rank
  FROM g
)
SELECT field, term_rank, normalized_term, searches FROM r WHERE term_rank <= {int(k)}
ORDER BY field NULLS FIRST, term_rank
"""


def unanswered_request_connections(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """The best-served one-stop connection for each request whose route has no direct flights.

    Best served means that the less-flown leg has the most flights; ties go to the first
    airport code. The risk band is the worse of the two legs'. Connections are sought once for
    each route asked for, among routes, not flights. Without one, the columns are NULL.
    """
    legs = route_answer_stats(flights).select("origin", "dest", "flights", "risk_band").checkpoint()
    asked = (
        normalized_requests(requests)
        .where(F.col("valid") & (F.col("origin") != F.col("dest")))
        .select("request_id", "origin", "dest")
        .join(legs, ["origin", "dest"], "left_anti")
    )
    first = legs.select("origin", F.col("dest").alias("via"), F.col("flights").alias("first_leg_flights"), F.col("risk_band").alias("b1"))
    second = legs.select(F.col("origin").alias("via"), "dest", F.col("flights").alias("second_leg_flights"), F.col("risk_band").alias("b2"))
    worse = (
        F.when((F.col("b1") == "high") | (F.col("b2") == "high"), "high")
        .when((F.col("b1") == "moderate") | (F.col("b2") == "moderate"), "moderate")
        .otherwise("low")
    )
    connection = F.struct("via", "first_leg_flights", "second_leg_flights", worse.alias("risk_band"))
    rank = F.struct(-F.least("first_leg_flights", "second_leg_flights"), "via")
    best = (
        asked.select("origin", "dest").distinct()
        .join(first, "origin")
        .where("via != origin AND via != dest")
        .join(second, ["via", "dest"])
        .groupBy("origin", "dest")
        .agg(F.min_by(connection, rank).alias("c"))
    )
    return asked.join(best, ["origin", "dest"], "left").select("request_id", "origin", "dest", "c.*")


UNANSWERED_REQUEST_CONNECTIONS_SQL = f"""
WITH q AS (SELECT request_id, origin, dest FROM ({ROUTE_REQUEST_ANSWERS_SQL}) WHERE status = 'no_flights' AND origin <> dest),
s AS (SELECT *, CASE risk_band WHEN 'high' THEN 2 WHEN 'moderate' THEN 1 ELSE 0 END AS risk FROM ({R.ROUTE_RISK_TABLE_SQL})),
c AS (SELECT q.request_id, a.dest AS via, a.flights AS n1, b.flights AS n2, greatest(a.risk, b.risk) AS risk,
             row_number() OVER (PARTITION BY q.request_id ORDER BY least(a.flights, b.flights) DESC, a.dest) AS place
      FROM q JOIN s a ON a.origin = q.origin JOIN s b ON b.origin = a.dest AND b.dest = q.dest
      WHERE a.dest <> q.origin AND a.dest <> q.dest)
SELECT q.request_id, q.origin, q.dest, c.via, c.n1 AS first_leg_flights, c.n2 AS second_leg_flights,
       CASE c.risk WHEN 2 THEN 'high' WHEN 1 THEN 'moderate' WHEN 0 THEN 'low' END AS risk_band
FROM q LEFT JOIN c ON c.request_id = q.request_id AND c.place = 1
"""
