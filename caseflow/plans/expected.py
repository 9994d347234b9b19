"""Expected results as DuckDB SQL, stating what each query returns.

Each ``sql/<name>.sql`` file selects from the shared case chain in ``sql/chain.sql``
(landing rows, raw and trusted rows, the star and its denormalised rows), written as
common table expressions over the input tables registered as views under their names.
A query over other file versions than the latest has their selection in
``sql/<name>.versions.sql``. The test suite runs both engines on the same tables and compares the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
CHAIN_FILE = "chain.sql"
VERSIONS_SUFFIX = ".versions.sql"


def _body(text: str) -> str:
    lines = [line for line in text.splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def with_chain(query: str, chain: str) -> str:
    """Prefix a query with the chain's common table expressions."""
    query = _body(query)
    chain = _body(chain)
    if query[:5].upper() == "WITH ":
        return f"WITH {chain},\n{query[5:]}"
    return f"WITH {chain}\n{query}"


def expected_sql(name: str) -> str:
    """Complete DuckDB SQL for one query."""
    chain = (SQL_DIR / CHAIN_FILE).read_text(encoding="utf-8")
    versions = SQL_DIR / f"{name}{VERSIONS_SUFFIX}"
    if versions.exists():
        before, _, rest = chain.partition("JOIN (")
        chain = f"{before}JOIN (\n{_body(versions.read_text(encoding='utf-8'))}\n) AS v{rest.partition(') AS v')[2]}"
    return with_chain((SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"), chain)


def expected_sql_catalogue() -> dict[str, str]:
    """Complete DuckDB SQL for every query that has an expected-result file."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name != CHAIN_FILE and not p.name.endswith(VERSIONS_SUFFIX))
    return {name: expected_sql(name) for name in names}
