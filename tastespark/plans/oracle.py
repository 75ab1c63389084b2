"""Reference SQL for the jobs, for checking them against an independent engine.

Each ``sql/<job>.sql`` file states what one job returns, in DuckDB SQL over
views named like the tables.  Shared steps live in ``sql/shared/<NAME>.sql``
and are pulled in as common table expressions by two markers:

* ``-- with: A B`` on the first line lists shared steps placed first;
* ``-- then: C D`` between the job's own steps places more shared steps after
  them (so a job can define its own ``R`` and reuse steps that read ``R``).

A job file is a list of ``name AS (...)`` steps (their inner lines indented)
followed by the final query, which starts at the first line beginning with
``SELECT``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _shared(name: str) -> str:
    body = (SQL_DIR / "shared" / f"{name}.sql").read_text().strip()
    return f"{name} AS (\n{body}\n)"


def assemble(text: str) -> str:
    """Expand the markers of one job file into a complete statement."""
    lines = text.strip().splitlines()
    pieces: list[str] = []
    chunk: list[str] = []
    final_at = min(i for i, line in enumerate(lines) if line.startswith("SELECT"))
    for line in lines[:final_at]:
        marker = line.strip()
        if marker.startswith("-- with:") or marker.startswith("-- then:"):
            own = "\n".join(chunk).strip().rstrip(",")
            if own:
                pieces.append(own)
            chunk = []
            pieces.extend(_shared(n) for n in marker.split(":", 1)[1].split())
        else:
            chunk.append(line)
    own = "\n".join(chunk).strip().rstrip(",")
    if own:
        pieces.append(own)
    final = "\n".join(lines[final_at:])
    return ("WITH " + ",\n".join(pieces) + "\n" + final) if pieces else final


def load(name: str) -> str:
    return assemble((SQL_DIR / f"{name}.sql").read_text())


def load_all() -> dict[str, str]:
    return {p.stem: load(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
