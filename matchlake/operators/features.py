"""Point-in-time features: every value for a match on day D uses only decided
matches dated strictly before D.

The same code serves the warehouse (probes are the decided matches) and
request-time scoring (probes are hypothetical matches), so both paths agree
by construction. A probe is a row with ``probe_id``, ``day``, ``team_home``,
``team_away``, ``venue`` and ``season``.

Each feature family reduces history to one row per (key, day) and then runs
one as-of window per key (see :mod:`matchlake.functions.asof`). Keys are
teams, unordered team pairs, raw venue strings and season strings; a NULL key
matches nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.asof import prior_state
from matchlake.schemas import FEATURE_COLUMNS
from matchlake.session import materialize

FORM_WINDOW = 5


def match_probes(facts: DataFrame) -> DataFrame:
    """Decided matches posed as probes of their own day."""
    return facts.select(
        F.col("match_id").alias("probe_id"),
        F.col("match_date").alias("day"),
        "team_home",
        "team_away",
        "venue",
        "season",
    )


def request_probes(requests: DataFrame) -> DataFrame:
    """Prediction requests posed as probes; the season is the target date's year."""
    return requests.select(
        F.col("request_id").alias("probe_id"),
        F.col("target_date").alias("day"),
        "team_home",
        "team_away",
        "venue",
        F.year("target_date").cast("string").alias("season"),
    )


def _team_results(facts: DataFrame) -> DataFrame:
    """Long form: one row per (match, team) in either role; a NULL winner is not a win."""
    teams = F.array_distinct(F.array(F.col("team_home"), F.col("team_away")))
    return (
        facts.select("match_id", F.col("match_date").alias("day"), "winner", F.explode(teams).alias("team"))
        .filter(F.col("team").isNotNull())
        .select(
            "team", "day", "match_id",
            F.coalesce((F.col("winner") == F.col("team")).cast("int"), F.lit(0)).alias("won"),
        )
    )


def _team_history(facts: DataFrame, form_window: int = FORM_WINDOW) -> DataFrame:
    """Per (team, day): form over the last ``form_window`` matches through that day, and the day.

    Only each day's latest ``form_window`` results can matter, so they are
    cut per (team, day) before anything else (the limit is applied map-side).
    """
    results = _team_results(facts)
    newest_first = Window.partitionBy("team", "day").orderBy(F.col("match_id").desc())
    daily = (
        results.withColumn("__rn", F.row_number().over(newest_first))
        .filter(F.col("__rn") <= form_window)
        .groupBy("team", "day")
        .agg(F.array_sort(F.collect_list(F.struct("match_id", "won"))).alias("res"))
    )
    # Each day holds at least one result, so the last ``form_window`` days
    # hold the last ``form_window`` results.
    recent_days = Window.partitionBy("team").orderBy("day").rowsBetween(-(form_window - 1), 0)
    joined = F.flatten(F.collect_list("res").over(recent_days))
    return daily.select(
        "team", "day", joined.alias("__all")
    ).select(
        "team",
        "day",
        F.expr(f"slice(__all, greatest(size(__all) - {form_window - 1}, 1), {form_window})").alias("__last"),
    ).select(
        "team",
        "day",
        F.expr("aggregate(__last, 0D, (acc, r) -> acc + r.won) / size(__last)").alias("form"),
        F.col("day").alias("last_day"),
    )


def _keyed_daily(facts: DataFrame) -> DataFrame:
    """Per (kind, key, day) counters for the pair, venue and season families, in one aggregation.

    pair: meetings (n) and wins of the smaller (w1) and larger (w2) name;
    venue: matches (n) and bat-first wins (w1); season: matches (n).
    """
    lo = F.least("team_home", "team_away")
    hi = F.greatest("team_home", "team_away")
    both = F.col("team_home").isNotNull() & F.col("team_away").isNotNull()
    entries = F.array(
        F.when(both, F.struct(F.lit("pair").alias("kind"), lo.alias("k1"), hi.alias("k2"),
                              (F.col("winner") == lo).alias("w1"), (F.col("winner") == hi).alias("w2"))),
        F.when(F.col("venue").isNotNull(), F.struct(F.lit("venue").alias("kind"), F.col("venue").alias("k1"),
                                                     F.lit("").alias("k2"), F.col("batting_first_won").alias("w1"),
                                                     F.lit(False).alias("w2"))),
        F.struct(F.lit("season").alias("kind"), F.col("season").alias("k1"), F.lit("").alias("k2"),
                 F.lit(False).alias("w1"), F.lit(False).alias("w2")),
    )
    rows = facts.select(F.col("match_date").alias("day"), F.explode(entries).alias("e")).filter(
        F.col("e").isNotNull() & F.col("e.k1").isNotNull()
    )
    return rows.groupBy("e.kind", "e.k1", "e.k2", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("e.w1")).alias("w1"),
        F.count_if(F.col("e.w2")).alias("w2"),
    )


def _probe_slots(probes: DataFrame) -> DataFrame:
    """Each probe as up to six rows: home team, away team, pair, venue, season and itself."""
    home, away = F.col("team_home"), F.col("team_away")
    both = home.isNotNull() & away.isNotNull()

    def slot(name, kind, k1, k2, cond=None):
        s = F.struct(F.lit(name).alias("slot"), F.lit(kind).alias("kind"), k1.alias("k1"), k2.alias("k2"))
        return F.when(cond, s) if cond is not None else s

    slots = F.array(
        slot("home", "team", home, F.lit(""), home.isNotNull()),
        slot("away", "team", away, F.lit(""), away.isNotNull()),
        slot("pair", "pair", F.least(home, away), F.greatest(home, away), both),
        slot("venue", "venue", F.col("venue"), F.lit(""), F.col("venue").isNotNull()),
        slot("season", "season", F.col("season"), F.lit(""), F.col("season").isNotNull()),
        slot("self", "none", F.lit(None).cast("string"), F.lit(None).cast("string")),
    )
    return probes.select("probe_id", "day", "team_home", F.explode(slots).alias("s")).filter(
        F.col("s").isNotNull()
    ).select("probe_id", "day", "team_home", "s.slot", "s.kind", "s.k1", "s.k2")


def daily_history(facts: DataFrame) -> DataFrame:
    """What each day added for each team, pair, venue and season: one row per (kind, k1, k2, day)."""
    team = _team_history(facts).select(
        F.lit("team").alias("kind"), F.col("team").alias("k1"), F.lit("").alias("k2"), "day",
        F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("w1"), F.lit(0).cast("bigint").alias("w2"),
        "form", F.col("day").alias("hday"),
    )
    keyed = _keyed_daily(facts).select(
        "kind", "k1", "k2", "day", "n", "w1", "w2",
        F.lit(None).cast("double").alias("form"), F.lit(None).cast("date").alias("hday"),
    )
    return team.unionByName(keyed)


def point_in_time_features(facts: DataFrame, probes: DataFrame) -> DataFrame:
    """All ten features for each probe: ``probe_id``, ``day`` and the feature columns."""
    return features_as_of(daily_history(facts), probes)


def features_as_of(history: DataFrame, probes: DataFrame) -> DataFrame:
    """All ten features for each probe, from the days of :func:`daily_history` before its own.

    One as-of window covers every key family. History rows carry per-day
    increments (and, for teams, the form through that day); probe rows carry
    none and sort before same-day history, so sums over the rows before a
    probe count exactly the strictly earlier matches. Probe keys are made
    distinct first, so the window input is bounded by the calendar.
    """
    slots = _probe_slots(probes)
    state = prior_state(
        history, slots.filter(F.col("kind") != "none"), ["kind", "k1", "k2"],
        sums=["n", "w1", "w2"], latest=["form", "hday"],
    ).withColumnRenamed("n", "played").withColumnRenamed("hday", "last_day")
    joined = slots.join(state, ["kind", "k1", "k2", "day"], "left")

    def pick(name: str, col: str):
        return F.max(F.when(F.col("slot") == name, F.col(col)))

    wide = joined.groupBy("probe_id", "day", "team_home").agg(
        pick("home", "form").alias("h_form"), pick("away", "form").alias("a_form"),
        pick("home", "last_day").alias("h_last"), pick("away", "last_day").alias("a_last"),
        pick("pair", "played").alias("p_played"), pick("pair", "w1").alias("p_w1"),
        pick("pair", "w2").alias("p_w2"), pick("pair", "k1").alias("p_lo"),
        pick("venue", "played").alias("v_played"), pick("venue", "w1").alias("v_w1"),
        pick("season", "played").alias("s_played"),
    )
    h2h = F.coalesce(F.col("p_played"), F.lit(0)).cast("bigint")
    wins = F.coalesce(F.when(F.col("team_home") == F.col("p_lo"), F.col("p_w1")).otherwise(F.col("p_w2")), F.lit(0)).cast("bigint")
    venue = F.coalesce(F.col("v_played"), F.lit(0)).cast("bigint")
    return wide.select(
        "probe_id", "day",
        F.col("h_form").alias("team_home_form_5"),
        F.col("a_form").alias("team_away_form_5"),
        h2h.alias("h2h_matches_played"),
        wins.alias("team_home_h2h_wins"),
        F.when(h2h > 0, wins / h2h).cast("double").alias("team_home_h2h_win_rate"),
        venue.alias("venue_matches_played"),
        F.when(venue > 0, F.col("v_w1") / venue).cast("double").alias("venue_bat_first_win_rate"),
        F.datediff("day", "h_last").alias("days_since_team_home_last_match"),
        F.datediff("day", "a_last").alias("days_since_team_away_last_match"),
        (F.coalesce(F.col("s_played"), F.lit(0)) + 1).cast("bigint").alias("match_number_in_season"),
    )


def _select(facts: DataFrame, probes: DataFrame, columns: list[str]) -> DataFrame:
    return point_in_time_features(facts, probes).select("probe_id", "day", *columns)


def team_form(facts: DataFrame, probes: DataFrame) -> DataFrame:
    """Each side's win rate over its last five earlier matches (NULL when none)."""
    return _select(facts, probes, ["team_home_form_5", "team_away_form_5"])


def head_to_head(facts: DataFrame, probes: DataFrame) -> DataFrame:
    """Earlier meetings of the pair, wins of today's home side, and the rate."""
    return _select(facts, probes, ["h2h_matches_played", "team_home_h2h_wins", "team_home_h2h_win_rate"])


def venue_effects(facts: DataFrame, probes: DataFrame) -> DataFrame:
    """Earlier matches at the same raw venue string and their bat-first win rate."""
    return _select(facts, probes, ["venue_matches_played", "venue_bat_first_win_rate"])


def rest_days(facts: DataFrame, probes: DataFrame) -> DataFrame:
    """Days since each side's latest earlier match, across seasons (NULL when none)."""
    return _select(facts, probes, ["days_since_team_home_last_match", "days_since_team_away_last_match"])


def match_number_in_season(facts: DataFrame, probes: DataFrame) -> DataFrame:
    """One plus the number of earlier decided matches with the same season string."""
    return _select(facts, probes, ["match_number_in_season"])


DEFAULT_TRAIN_SEASONS = ("2022",)
DEFAULT_VAL_SEASON = "2023"
DEFAULT_VAL_BEFORE = dt.date(2023, 5, 1)


def split_column(
    train_seasons=DEFAULT_TRAIN_SEASONS,
    val_season: str = DEFAULT_VAL_SEASON,
    val_before: dt.date = DEFAULT_VAL_BEFORE,
):
    """train / val / holdout by season and date; holdout is the catch-all."""
    return (
        F.when(F.col("season").isin(list(train_seasons)), "train")
        .when((F.col("season") == val_season) & (F.col("match_date") < F.lit(val_before)), "val")
        .otherwise("holdout")
    )


def chronological_split(facts: DataFrame, **split_args) -> DataFrame:
    return facts.select("match_id", split_column(**split_args).alias("split"))


MATCH_SET_CONTEXT = [
    "match_id", "match_date", "season", "team_home", "team_away", "venue", "city",
    "toss_winner", "toss_decision", "batting_first",
]
MATCH_SET_COLUMNS = MATCH_SET_CONTEXT + FEATURE_COLUMNS + ["batting_first_won", "split"]


def match_set(facts: DataFrame, feats: DataFrame | None = None, **split_args) -> DataFrame:
    """The wide modelling table: context, the ten features, the label and the split.

    ``feats`` may hold the features of these matches (match_id and the feature columns) if they are known.
    """
    if feats is None:
        feats = point_in_time_features(facts, match_probes(facts)).withColumnRenamed("probe_id", "match_id").drop("day")
    return (
        facts.join(feats, "match_id", "left")
        .withColumn("split", split_column(**split_args))
        .select(*MATCH_SET_COLUMNS)
    )


def _touched_keys(matches: DataFrame, *more: str) -> DataFrame:
    """Teams, venue and season of each match: kind and key, with match_date and the columns in ``more``."""
    keys = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(c).alias("key"))
                     for kind, c in (("team", "team_home"), ("team", "team_away"), ("venue", "venue"), ("season", "season"))))
    return matches.select("match_date", *more, F.explode(keys).alias("k")).select("match_date", *more, "k.kind", "k.key").where("key IS NOT NULL")


def affected_matches(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids of the matches in ``after`` whose row in the match set may differ, given the match facts before and after.

    These are the matches that were added or changed, and all later ones of a team, venue or season that an added,
    changed or removed match has or had. A pair of teams needs no key of its own, as both teams have one.
    """
    def rows(facts: DataFrame, name: str) -> DataFrame:
        return facts.select("match_id", F.struct(*sorted(facts.columns)).alias(name))

    changed = materialize(rows(before, "old").join(rows(after, "new"), "match_id", "full").where("NOT (old <=> new)"))
    versions = changed.select(F.explode(F.array("old", "new")).alias("v")).where("v IS NOT NULL").select("v.*")
    since = _touched_keys(versions).groupBy("kind", "key").agg(F.min("match_date").alias("since"))
    later = _touched_keys(after, "match_id").join(since, ["kind", "key"]).where("match_date > since")
    return later.select("match_id").union(changed.where("new IS NOT NULL").select("match_id")).distinct()


def updated_match_set(stored: DataFrame, before: DataFrame, after: DataFrame, **split_args) -> DataFrame:
    """Bring a stored match set up to date: equal to ``match_set(after)``, but only affected matches are computed.

    ``before`` has the match facts that ``stored`` was made from, ``after`` those of today. Only the history of the
    affected matches' own teams, pairs, venues and seasons is read.
    """
    again = materialize(affected_matches(before, after))
    matches = after.join(again, "match_id", "left_semi")
    probes = match_probes(matches)
    own = _probe_slots(probes).select("kind", "k1", "k2").distinct()
    history = daily_history(after).join(own, ["kind", "k1", "k2"], "left_semi")
    feats = features_as_of(history, probes).withColumnRenamed("probe_id", "match_id").drop("day")
    kept = stored.join(again, "match_id", "left_anti").join(after.select("match_id"), "match_id", "left_semi")
    return kept.select(*MATCH_SET_COLUMNS).union(match_set(matches, feats, **split_args))


def request_features(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """The ten features for each request, from decided matches before its target date."""
    feats = point_in_time_features(facts, request_probes(requests))
    return feats.select(F.col("probe_id").alias("request_id"), *FEATURE_COLUMNS)
