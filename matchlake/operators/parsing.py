"""Validation and flattening of the three document kinds, as column expressions.

A document is valid only if every rule holds everywhere in it; one bad ball
rejects the whole match and one bad fixture rejects its whole page. Rules
(applied to parsed JSON):

* strings must be JSON strings; integers also accept integral numbers and
  digit strings such as "5" (not "four");
* optional fields may be absent or null, except lists, which may be absent
  but not an explicit null; required fields must be present and not null.

Nested lists are checked with ``forall`` lambdas on each row, so validation
needs no shuffle and no explode. Flattening explodes only valid documents.
Functions take the name of a VARIANT column holding the parsed document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions import jsondoc as J

# Lower-case markers of a league fixture name; "ipl " keeps its space so that
# names such as "IPL3" do not count.
LEAGUE_MARKERS = ("indian premier league", "ipl ")


def _first_failure(doc: str, rules_of) -> Column:
    """The first broken rule's reason, with the document bound once (see :func:`J.bind`)."""
    rules = rules_of("dd")
    body = " ".join(f"WHEN NOT coalesce({cond}, false) THEN '{reason}'" for reason, cond in rules)
    return J.bind(f"`{doc}`", "dd", f"CASE {body} END")


# Match documents -----------------------------------------------------------------

def _match_rules(d: str) -> list[tuple[str, str]]:
    info = J.get(d, "$.info")
    season = J.get(d, "$.info.season")
    dates = J.get(d, "$.info.dates")
    teams = J.get(d, "$.info.teams")
    toss = J.get(d, "$.info.toss")
    outcome = J.get(d, "$.info.outcome")
    by = J.get(d, "$.info.outcome.by")
    officials = J.get(d, "$.info.officials")
    date_ok = (
        f"(coalesce({J.typ('x')} = 'STRING', false) AND try_variant_get(x, '$', 'string') RLIKE "
        f"'^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' AND "
        f"try_to_date(try_variant_get(x, '$', 'string'), 'yyyy-MM-dd') IS NOT NULL)"
    )
    official_lists = " AND ".join(
        J.opt_list(J.get(officials, f"$.{k}"), J.str_ok("x"))
        for k in ("umpires", "tv_umpires", "reserve_umpires", "match_referees")
    )
    wicket = f"({J.str_ok(J.get('w', '$.player_out'))} AND {J.str_ok(J.get('w', '$.kind'))})"
    extras = J.get("b", "$.extras")
    delivery = " AND ".join([
        J.str_ok(J.get("b", "$.batter")),
        J.str_ok(J.get("b", "$.non_striker")),
        J.str_ok(J.get("b", "$.bowler")),
        J.obj_ok(J.get("b", "$.runs")),
        J.int_ok(J.get("b", "$.runs.batter")),
        J.int_ok(J.get("b", "$.runs.extras")),
        J.int_ok(J.get("b", "$.runs.total")),
        f"({J.is_absent_or_null(extras)} OR ({J.as_map(extras)} IS NOT NULL AND "
        f"forall(map_values({J.as_map(extras)}), v -> {J.int_ok('v')})))",
        J.opt_list(J.get("b", "$.wickets"), wicket, "w"),
    ])
    over = f"({J.int_ok(J.get('o', '$.over'))} AND {J.req_list(J.get('o', '$.deliveries'), delivery, 'b')})"
    innings = " AND ".join([
        J.str_ok(J.get("i", "$.team")),
        J.opt_bool(J.get("i", "$.super_over")),
        J.opt_list(J.get("i", "$.overs"), over, "o"),
    ])
    outcome_fields = " AND ".join(
        J.opt_str(J.get(outcome, f"$.{k}")) for k in ("winner", "result", "method", "eliminator")
    )
    by_fields = f"{J.opt_int(J.get(by, '$.runs'))} AND {J.opt_int(J.get(by, '$.wickets'))}"
    return [
        ("info is not an object", J.obj_ok(info)),
        ("bad season", f"({J.str_ok(season)} OR {J.int_ok(season)})"),
        ("bad dates", f"({J.req_list(dates, date_ok)} AND size({J.as_list(dates)}) >= 1)"),
        ("fewer than two teams", f"({J.req_list(teams, J.str_ok('x'))} AND size({J.as_list(teams)}) >= 2)"),
        ("bad toss", f"({J.obj_ok(toss)} AND {J.str_ok(J.get(toss, '$.winner'))} AND "
                     f"{J.str_ok(J.get(toss, '$.decision'))})"),
        ("bad outcome", f"({J.obj_ok(outcome)} AND {outcome_fields} AND {J.opt_obj(by, by_fields)})"),
        ("bad venue or city", f"({J.opt_str(J.get(d, '$.info.venue'))} AND {J.opt_str(J.get(d, '$.info.city'))})"),
        ("bad player of match", J.opt_list(J.get(d, "$.info.player_of_match"), J.str_ok("x"))),
        ("bad officials", J.opt_obj(officials, official_lists)),
        ("bad innings", J.req_list(J.get(d, "$.innings"), innings, "i")),
    ]


def match_rejection(doc: str = "doc") -> Column:
    """NULL for a valid match document, else the first rule it breaks."""
    return F.when(F.col(doc).isNull(), F.lit("not a single JSON value")).otherwise(
        _first_failure(doc, _match_rules)
    )


def _season(d: str) -> Column:
    e = F.try_variant_get(F.col(d), "$.info.season", "variant")
    t = F.schema_of_variant(e)
    return F.when(t == "STRING", F.try_variant_get(e, "$", "string")).otherwise(
        F.try_variant_get(e, "$", "bigint").cast("string")
    )


def _str(d: str, path: str) -> Column:
    return F.expr(J.text(d, path))


def _officials(d: str) -> Column:
    o = J.get(d, "$.info.officials")
    lists = [
        F.coalesce(F.try_variant_get(F.col(d), f"$.info.officials.{k}", "array<string>"),
                   F.array().cast("array<string>")).alias(k)
        for k in ("umpires", "tv_umpires", "reserve_umpires", "match_referees")
    ]
    return F.when(~F.expr(J.is_absent_or_null(o)), F.struct(*lists))


MATCH_COLUMNS = [
    "match_id", "season", "match_date", "venue", "city", "team_home", "team_away", "toss_winner",
    "toss_decision", "winner", "win_margin_type", "win_margin", "method", "player_of_match", "officials",
    "raw_ingested_at", "parsed_at",
]


def flatten_matches(valid: DataFrame, run_time, doc: str = "doc") -> DataFrame:
    """One typed match row per valid document.

    ``valid`` has ``match_id``, ``ingested_at`` and the parsed ``doc``. Team
    home and away are the first two teams; the margin is runs when given,
    else wickets; text is kept byte for byte.
    """
    runs = F.try_variant_get(F.col(doc), "$.info.outcome.by.runs", "int")
    wickets = F.try_variant_get(F.col(doc), "$.info.outcome.by.wickets", "int")
    return valid.select(
        "match_id",
        _season(doc).alias("season"),
        F.to_date(F.try_variant_get(F.col(doc), "$.info.dates[0]", "string"), "yyyy-MM-dd").alias("match_date"),
        _str(doc, "$.info.venue").alias("venue"),
        _str(doc, "$.info.city").alias("city"),
        _str(doc, "$.info.teams[0]").alias("team_home"),
        _str(doc, "$.info.teams[1]").alias("team_away"),
        _str(doc, "$.info.toss.winner").alias("toss_winner"),
        _str(doc, "$.info.toss.decision").alias("toss_decision"),
        _str(doc, "$.info.outcome.winner").alias("winner"),
        F.when(runs.isNotNull(), "runs").when(wickets.isNotNull(), "wickets").alias("win_margin_type"),
        F.coalesce(runs, wickets).alias("win_margin"),
        _str(doc, "$.info.outcome.method").alias("method"),
        _str(doc, "$.info.player_of_match[0]").alias("player_of_match"),
        _officials(doc).alias("officials"),
        F.col("ingested_at").alias("raw_ingested_at"),
        F.lit(run_time).cast("timestamp").alias("parsed_at"),
    )


DELIVERY_COLUMNS = [
    "match_id", "innings", "over_number", "ball_in_over", "batting_team", "bowling_team", "batter",
    "non_striker", "bowler", "runs_batter", "runs_extras", "runs_total", "extras_type", "wicket_kind",
    "player_out",
]


def flatten_deliveries(valid: DataFrame, doc: str = "doc") -> DataFrame:
    """One typed row per ball of every valid document, super overs skipped.

    Innings are numbered before super overs are dropped; ``ball_in_over`` is
    the position in the over's list, so wides and no-balls count. The extra
    kept is the key that sorts first by UTF-8 length and then by bytes.
    """
    empty = F.array().cast("array<variant>")
    innings = valid.select(
        "match_id",
        F.try_variant_get(F.col(doc), "$.info.teams", "array<string>").alias("teams"),
        F.posexplode(F.try_variant_get(F.col(doc), "$.innings", "array<variant>")).alias("i_pos", "inn"),
    ).filter(~F.coalesce(F.try_variant_get(F.col("inn"), "$.super_over", "boolean"), F.lit(False)))
    overs = innings.select(
        "match_id", "teams", "i_pos", "inn",
        F.explode(F.coalesce(F.try_variant_get(F.col("inn"), "$.overs", "array<variant>"), empty)).alias("ov"),
    )
    balls = overs.select(
        "match_id", "teams", "i_pos",
        F.try_variant_get(F.col("inn"), "$.team", "string").alias("batting_team"),
        F.try_variant_get(F.col("ov"), "$.over", "smallint").alias("over_number"),
        F.posexplode(F.try_variant_get(F.col("ov"), "$.deliveries", "array<variant>")).alias("b_pos", "b"),
    )
    extras_keys = F.map_keys(F.try_variant_get(F.col("b"), "$.extras", "map<string,variant>"))
    first_extra = F.expr(
        "element_at(array_sort(transform(__keys, k -> named_struct('len', octet_length(k), 'key', k))), 1).key"
    )
    first_wicket = F.try_variant_get(F.col("b"), "$.wickets[0]", "variant")
    return balls.withColumn("__keys", extras_keys).select(
        "match_id",
        (F.col("i_pos") + 1).cast("smallint").alias("innings"),
        "over_number",
        (F.col("b_pos") + 1).cast("smallint").alias("ball_in_over"),
        "batting_team",
        F.when(F.col("batting_team") == F.get("teams", 0), F.get("teams", 1)).otherwise(F.get("teams", 0)).alias("bowling_team"),
        F.try_variant_get(F.col("b"), "$.batter", "string").alias("batter"),
        F.try_variant_get(F.col("b"), "$.non_striker", "string").alias("non_striker"),
        F.try_variant_get(F.col("b"), "$.bowler", "string").alias("bowler"),
        F.try_variant_get(F.col("b"), "$.runs.batter", "smallint").alias("runs_batter"),
        F.try_variant_get(F.col("b"), "$.runs.extras", "smallint").alias("runs_extras"),
        F.try_variant_get(F.col("b"), "$.runs.total", "smallint").alias("runs_total"),
        F.when(F.size("__keys") > 0, first_extra).alias("extras_type"),
        F.try_variant_get(first_wicket, "$.kind", "string").alias("wicket_kind"),
        F.try_variant_get(first_wicket, "$.player_out", "string").alias("player_out"),
    )


# Venue summaries -----------------------------------------------------------------

def _venue_rules(d: str) -> list[tuple[str, str]]:
    coords = J.get(d, "$.coordinates")
    urls = J.get(d, "$.content_urls")
    desktop = J.get(d, "$.content_urls.desktop")
    return [
        ("missing title", J.str_ok(J.get(d, "$.title"))),
        ("bad description or extract", f"({J.opt_str(J.get(d, '$.description'))} AND {J.opt_str(J.get(d, '$.extract'))})"),
        ("bad coordinates", J.opt_obj(coords, f"{J.number_ok(J.get(coords, '$.lat'))} AND {J.number_ok(J.get(coords, '$.lon'))}")),
        ("bad content urls", J.opt_obj(urls, f"{J.obj_ok(desktop)} AND {J.str_ok(J.get(desktop, '$.page'))}")),
    ]


def venue_rejection(doc: str = "doc") -> Column:
    return F.when(F.col(doc).isNull(), F.lit("not a single JSON value")).otherwise(
        _first_failure(doc, _venue_rules)
    )


VENUE_COLUMNS = [
    "wiki_title", "display_title", "description", "extract", "latitude", "longitude", "wikipedia_url",
    "content_sha256", "raw_response_id",
]


def parse_venues(picked: DataFrame, doc: str = "doc") -> DataFrame:
    """Venue rows from valid picked summaries: the title key is the URL's last segment.

    ``picked`` has ``url``, ``response_id``, ``content_sha256`` and ``doc``.
    """
    coords = J.get(doc, "$.coordinates")
    has_coords = f"NOT {J.is_absent_or_null(coords)}"
    return picked.filter(venue_rejection(doc).isNull()).select(
        F.substring_index(F.col("url"), "/", -1).alias("wiki_title"),
        _str(doc, "$.title").alias("display_title"),
        _str(doc, "$.description").alias("description"),
        _str(doc, "$.extract").alias("extract"),
        F.expr(f"CASE WHEN {has_coords} THEN {J.as_double(J.get(doc, '$.coordinates.lat'))} END").alias("latitude"),
        F.expr(f"CASE WHEN {has_coords} THEN {J.as_double(J.get(doc, '$.coordinates.lon'))} END").alias("longitude"),
        _str(doc, "$.content_urls.desktop.page").alias("wikipedia_url"),
        "content_sha256",
        F.col("response_id").alias("raw_response_id"),
    )


# Fixture pages -------------------------------------------------------------------

def _fixture_ok(x: str) -> str:
    return " AND ".join([
        J.str_ok(J.get(x, "$.id")),
        J.str_ok(J.get(x, "$.name")),
        J.str_ok(J.get(x, "$.date")),
        *[J.opt_str(J.get(x, f"$.{k}")) for k in ("dateTimeGMT", "venue", "status", "matchType", "series_id")],
        J.opt_list(J.get(x, "$.teams"), J.str_ok("t"), "t"),
        J.opt_bool(J.get(x, "$.matchEnded")),
        J.opt_bool(J.get(x, "$.matchStarted")),
    ])


def _page_rules(d: str) -> list[tuple[str, str]]:
    return [
        ("missing status", J.str_ok(J.get(d, "$.status"))),
        ("bad fixture", J.opt_list(J.get(d, "$.data"), f"({_fixture_ok('f')})", "f")),
    ]


def page_rejection(doc: str = "doc") -> Column:
    return F.when(F.col(doc).isNull(), F.lit("not a single JSON value")).otherwise(
        _first_failure(doc, _page_rules)
    )


_ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _utc_timestamp(text: Column, pattern: str) -> Column:
    """Read a zone-less ISO text as UTC, whatever the session's time zone."""
    whole = F.when(text.rlike(_ISO_DATE), F.concat(text, F.lit("T00:00"))).otherwise(F.regexp_replace(text, " ", "T"))
    parsed = F.try_to_timestamp(F.concat(whole, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS]XXX"))
    return F.when(text.rlike(pattern), parsed)


def series_name(name: Column) -> Column:
    """The last comma-separated segment of the name, white space (tabs included) stripped."""
    last = F.substring_index(name, ",", -1)
    return F.regexp_replace(last, r"(?U)^\s+|\s+$", "")


def is_league(name: Column, markers=LEAGUE_MARKERS) -> Column:
    lower = F.lower(name)
    cond = F.lit(False)
    for m in markers:
        cond = cond | lower.contains(m)
    return cond


FIXTURE_COLUMNS = [
    "fixture_id", "match_name", "match_type", "status", "venue", "match_date", "series_name", "team_1",
    "team_2", "is_league", "raw_response_id",
]


def parse_fixtures(pages: DataFrame, markers=LEAGUE_MARKERS, doc: str = "doc") -> DataFrame:
    """One row per fixture of every valid page, with its 0-based ``position``.

    ``pages`` has ``response_id`` and ``doc``; ``fetched_at`` is carried when present.
    """
    extra = [c for c in ("fetched_at",) if c in pages.columns]
    valid = pages.filter(page_rejection(doc).isNull())
    rows = valid.select(
        "response_id", *extra,
        F.posexplode(F.try_variant_get(F.col(doc), "$.data", "array<variant>")).alias("position", "f"),
    )
    f = "f"
    name = F.expr(J.text(f, "$.name"))
    dtg = F.expr(J.text(f, "$.dateTimeGMT"))
    date = F.expr(J.text(f, "$.date"))
    match_date = F.coalesce(_utc_timestamp(dtg, _ISO_DATETIME), _utc_timestamp(date, _ISO_DATE))
    teams = F.try_variant_get(F.col(f), "$.teams", "array<string>")
    return rows.select(
        F.expr(J.text(f, "$.id")).alias("fixture_id"),
        name.alias("match_name"),
        F.expr(J.text(f, "$.matchType")).alias("match_type"),
        F.expr(J.text(f, "$.status")).alias("status"),
        F.expr(J.text(f, "$.venue")).alias("venue"),
        match_date.alias("match_date"),
        series_name(name).alias("series_name"),
        F.get(teams, 0).alias("team_1"),
        F.get(teams, 1).alias("team_2"),
        is_league(name, markers).alias("is_league"),
        F.col("response_id").alias("raw_response_id"),
        F.col("position").cast("int").alias("position"),
        *extra,
    )


def latest_fixture_state(fixtures: DataFrame) -> DataFrame:
    """One row per fixture: the version with the greatest (fetched_at, response id, position).

    A ``max`` over a struct: combined map-side, so a fixture repeated on many
    pages never gathers its versions in one task.
    """
    rest = [c for c in FIXTURE_COLUMNS if c not in ("fixture_id", "raw_response_id")]
    best = fixtures.groupBy("fixture_id").agg(
        F.max(F.struct("fetched_at", "raw_response_id", "position", *rest)).alias("__v")
    )
    return best.select("fixture_id", *[F.col(f"__v.{c}").alias(c) for c in FIXTURE_COLUMNS if c != "fixture_id"]).select(*FIXTURE_COLUMNS)
