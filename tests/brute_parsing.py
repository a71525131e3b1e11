"""Row-by-row re-implementation of the document rules in plain Python.

Used only by the tests, as an independent statement of what the Spark
parsers must return.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

import pandas as pd


def _no_constants(name):
    raise ValueError(name)


def strict_load(text):
    try:
        return True, json.loads(text, parse_constant=_no_constants)
    except (ValueError, TypeError, RecursionError):
        return False, None


MISSING = object()


def g(obj, *path):
    cur = obj
    for p in path:
        if isinstance(p, int):
            if not isinstance(cur, list) or p >= len(cur):
                return MISSING
            cur = cur[p]
        else:
            if not isinstance(cur, dict) or p not in cur:
                return MISSING
            cur = cur[p]
    return cur


def is_str(x):
    return isinstance(x, str)


def is_int(x):
    if isinstance(x, bool):
        return False
    if isinstance(x, int):
        return True
    if isinstance(x, float):
        return x.is_integer()
    if isinstance(x, str):
        return re.fullmatch(r"[-+]?[0-9]+", x) is not None
    return False


def opt_str(x):
    return x is MISSING or x is None or is_str(x)


def opt_int(x):
    return x is MISSING or x is None or is_int(x)


def opt_bool(x):
    return x is MISSING or x is None or isinstance(x, bool)


def opt_list(x, each=lambda e: True):
    return x is MISSING or (isinstance(x, list) and all(each(e) for e in x))


def req_list(x, each=lambda e: True):
    return isinstance(x, list) and all(each(e) for e in x)


def opt_obj(x, inner=lambda o: True):
    return x is MISSING or x is None or (isinstance(x, dict) and inner(x))


def _date_ok(x):
    if not is_str(x) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", x):
        return False
    try:
        dt.date.fromisoformat(x)
        return True
    except ValueError:
        return False


def match_valid(d) -> bool:
    info = g(d, "info")
    if not isinstance(info, dict):
        return False
    season = g(info, "season")
    if not (is_str(season) or is_int(season)):
        return False
    dates = g(info, "dates")
    if not (req_list(dates, _date_ok) and len(dates) >= 1):
        return False
    teams = g(info, "teams")
    if not (req_list(teams, is_str) and len(teams) >= 2):
        return False
    toss = g(info, "toss")
    if not (isinstance(toss, dict) and is_str(g(toss, "winner")) and is_str(g(toss, "decision"))):
        return False
    out = g(info, "outcome")
    if not isinstance(out, dict):
        return False
    if not all(opt_str(g(out, k)) for k in ("winner", "result", "method", "eliminator")):
        return False
    if not opt_obj(g(out, "by"), lambda b: opt_int(g(b, "runs")) and opt_int(g(b, "wickets"))):
        return False
    if not (opt_str(g(info, "venue")) and opt_str(g(info, "city"))):
        return False
    if not opt_list(g(info, "player_of_match"), is_str):
        return False
    if not opt_obj(g(info, "officials"), lambda o: all(
        opt_list(g(o, k), is_str) for k in ("umpires", "tv_umpires", "reserve_umpires", "match_referees"))):
        return False

    def wicket_ok(w):
        return is_str(g(w, "player_out")) and is_str(g(w, "kind"))

    def ball_ok(b):
        runs = g(b, "runs")
        extras = g(b, "extras")
        return (
            is_str(g(b, "batter")) and is_str(g(b, "non_striker")) and is_str(g(b, "bowler"))
            and isinstance(runs, dict) and all(is_int(g(runs, k)) for k in ("batter", "extras", "total"))
            and (extras is MISSING or extras is None or (isinstance(extras, dict) and all(is_int(v) for v in extras.values())))
            and opt_list(g(b, "wickets"), wicket_ok)
        )

    def over_ok(o):
        return is_int(g(o, "over")) and req_list(g(o, "deliveries"), ball_ok)

    def inn_ok(i):
        return is_str(g(i, "team")) and opt_bool(g(i, "super_over")) and opt_list(g(i, "overs"), over_ok)

    return req_list(g(d, "innings"), inn_ok)


def _val(x):
    return None if x is MISSING else x


def _int(x):
    if x is MISSING or x is None:
        return None
    return int(float(x)) if not isinstance(x, str) else int(x)


def season_text(s):
    if isinstance(s, str):
        return s
    return str(int(s))


def landing(files: pd.DataFrame) -> pd.DataFrame:
    rows = {}
    for path, text, landed in files[["file_path", "raw_text", "landed_at"]].itertuples(index=False):
        if not path.endswith(".json"):
            continue
        ok, _ = strict_load(text)
        if not ok:
            continue
        mid = path.rsplit("/", 1)[-1][: -len(".json")]
        key = (landed, text.encode("utf-8"))
        if mid not in rows or key > rows[mid][0]:
            rows[mid] = (key, text)
    return pd.DataFrame([(m, v[1]) for m, v in rows.items()], columns=["match_id", "raw_content"])


def flatten(bronze: pd.DataFrame):
    matches, balls, valid_ids = [], [], []
    for mid, text in bronze.itertuples(index=False):
        d = json.loads(text)
        if not match_valid(d):
            continue
        valid_ids.append(mid)
        info = d["info"]
        by = g(info, "outcome", "by")
        runs = g(by, "runs") if isinstance(by, dict) else MISSING
        wkts = g(by, "wickets") if isinstance(by, dict) else MISSING
        if runs is not MISSING and runs is not None:
            mt, mv = "runs", _int(runs)
        elif wkts is not MISSING and wkts is not None:
            mt, mv = "wickets", _int(wkts)
        else:
            mt, mv = None, None
        pom = g(info, "player_of_match", 0)
        matches.append((
            mid, season_text(info["season"]), dt.date.fromisoformat(info["dates"][0]), _val(g(info, "venue")),
            _val(g(info, "city")), info["teams"][0], info["teams"][1], info["toss"]["winner"],
            info["toss"]["decision"], _val(g(info, "outcome", "winner")), mt, mv,
            _val(g(info, "outcome", "method")), _val(pom),
        ))
        teams = info["teams"]
        for ipos, inn in enumerate(d["innings"]):
            if inn.get("super_over") is True:
                continue
            bat = inn["team"]
            bowl = teams[1] if bat == teams[0] else teams[0]
            for over in (inn.get("overs") or []):
                for bpos, b in enumerate(over["deliveries"]):
                    extras = b.get("extras") or {}
                    ex = sorted(extras, key=lambda k: (len(k.encode("utf-8")), k.encode("utf-8")))
                    w = (b.get("wickets") or [None])[0]
                    balls.append((
                        mid, ipos + 1, _int(over["over"]), bpos + 1, bat, bowl, b["batter"], b["non_striker"],
                        b["bowler"], _int(b["runs"]["batter"]), _int(b["runs"]["extras"]), _int(b["runs"]["total"]),
                        ex[0] if ex else None, w["kind"] if w else None, w["player_out"] if w else None,
                    ))
    return matches, balls, valid_ids


def _says_json(headers):
    h = dict(headers) if headers is not None else {}
    ct = h.get("content-type")
    return ct is not None and "application/json" in ct.lower()


def latest_per_url(resp: pd.DataFrame, source: str):
    best = {}
    for r in resp.itertuples(index=False):
        if r.source != source or r.status_code != 200 or not _says_json(r.headers):
            continue
        ok, _ = strict_load(r.body)
        if not ok:
            continue
        key = (r.fetched_at, r.response_id)
        if r.url not in best or key > best[r.url][0]:
            best[r.url] = (key, r)
    return [v[1] for v in best.values()]


def _num(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str):
        try:
            return float(x)
        except ValueError:
            return None
    return None


def venue_valid(d):
    return (
        isinstance(d, dict) and is_str(g(d, "title"))
        and opt_str(g(d, "description")) and opt_str(g(d, "extract"))
        and opt_obj(g(d, "coordinates"), lambda c: _num(g(c, "lat")) is not None and _num(g(c, "lon")) is not None)
        and opt_obj(g(d, "content_urls"), lambda c: isinstance(g(c, "desktop"), dict) and is_str(g(c, "desktop", "page")))
    )


def venues(resp: pd.DataFrame):
    out = []
    for r in latest_per_url(resp, "wikipedia"):
        d = json.loads(r.body)
        if not venue_valid(d):
            continue
        c = g(d, "coordinates")
        has = isinstance(c, dict)
        out.append((
            r.url.rsplit("/", 1)[-1], d["title"], _val(g(d, "description")), _val(g(d, "extract")),
            _num(c["lat"]) if has else None, _num(c["lon"]) if has else None,
            _val(g(d, "content_urls", "desktop", "page")), hashlib.sha256(r.body.encode("utf-8")).hexdigest(),
            r.response_id,
        ))
    return out


def fixture_ok(f):
    return (
        isinstance(f, dict) and is_str(g(f, "id")) and is_str(g(f, "name")) and is_str(g(f, "date"))
        and all(opt_str(g(f, k)) for k in ("dateTimeGMT", "venue", "status", "matchType", "series_id"))
        and opt_list(g(f, "teams"), is_str) and opt_bool(g(f, "matchEnded")) and opt_bool(g(f, "matchStarted"))
    )


def page_valid(d):
    return isinstance(d, dict) and is_str(g(d, "status")) and opt_list(g(d, "data"), fixture_ok)


_DT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?")


def _when(dtg, date):
    for text, pat in ((dtg, _DT), (date, re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}"))):
        if isinstance(text, str) and pat.fullmatch(text):
            try:
                return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
            except ValueError:
                continue
    return None


def fixtures(resp: pd.DataFrame, markers=("indian premier league", "ipl ")):
    rows, rejected = [], 0
    for r in resp.itertuples(index=False):
        if r.source != "cricketdata" or r.status_code != 200 or not _says_json(r.headers):
            continue
        ok, d = strict_load(r.body)
        if not ok:
            continue
        if not page_valid(d):
            rejected += 1
            continue
        for pos, f in enumerate(d.get("data") or []):
            name = f["name"]
            teams = f.get("teams") or []
            rows.append((
                f["id"], name, _val(g(f, "matchType")), _val(g(f, "status")), _val(g(f, "venue")),
                _when(_val(g(f, "dateTimeGMT")), f["date"]), name.split(",")[-1].strip(),
                teams[0] if len(teams) > 0 else None, teams[1] if len(teams) > 1 else None,
                any(m in name.lower() for m in markers), r.response_id, pos, r.fetched_at,
            ))
    return rows, rejected
