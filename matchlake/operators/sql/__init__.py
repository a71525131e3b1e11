"""Reference SQL for the operators, written independently of the DataFrame code.

Each ``<name>.sql`` states what the operator of the same name returns, as
plain SQL over the stored tables registered as views under their own names
(``silver_matches``, ``team_lookup``, ...). A first line ``-- needs: a, b``
names other files whose queries it uses as common table expressions; they are
prepended in dependency order. The test suite runs these in DuckDB and
compares them with the DataFrame results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _needs(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- needs:"):
        return [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
    return []


def _body(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _order(name: str, seen: list[str]) -> None:
    for dep in _needs(_body(name)):
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def reference_sql(name: str) -> str:
    """The complete SQL text for ``name``, with the queries it needs as CTEs."""
    order: list[str] = []
    _order(name, order)
    deps = order[:-1]
    body = _body(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d).rstrip().rstrip(';')}\n)" for d in deps)
    lines = body.splitlines()
    code = [ln for ln in lines if not ln.lstrip().startswith("--")]
    text = "\n".join(code).lstrip()
    if text[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{text[5:]}"
    return f"WITH {ctes}\n{body}"
