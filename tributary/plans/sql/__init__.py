"""Reference SQL (DuckDB dialect) stating what jobs return, over the input tables as views.

Each ``<job>.sql`` file holds the final query of one job, optionally starting with its own
WITH-clauses; shared relations (canonical rows, silver tables) live in ``shared/`` and are
prepended as named WITH-clauses in dependency order. A job file whose first line is
``-- partial`` leaves out columns that cannot be stated exactly (run clocks, open hashes);
the tests compare the other columns, and it is not offered as a full statement of the job.
"""

from __future__ import annotations

import re
from importlib import resources

# shared relations, in the order they must be defined
SHARED = (
    "canonical", "typed", "hospital_master", "owner_master", "pet_master", "doctor_master",
    "medication_master", "visit_fact", "treatment_fact", "invoice_fact", "counted", "per_visit",
)


def _text(path: str) -> str:
    return resources.files(__package__).joinpath(path).read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def _uses(text: str) -> list[str]:
    """Other jobs a job's SQL reads, from a ``-- uses: a, b`` line; each becomes a relation
    named ``job_<name>``."""
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def _dependencies(job: str) -> list[str]:
    """Jobs read by ``job``, transitively, each before the jobs that read it."""
    order: list[str] = []

    def visit(name: str) -> None:
        for dep in _uses(_text(f"{name}.sql")):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(job)
    return order


def _job_relation(job: str) -> str:
    body = _strip_comments(_text(f"{job}.sql"))
    if re.match(r"(?is)^with\s", body):
        return f"SELECT * FROM ({body})"
    return body


def reference_sql(job: str) -> str:
    """Complete SQL for ``job``: the shared relations as WITH-clauses, then its query."""
    ctes = [f"{name} AS (\n{_strip_comments(_text(f'shared/{name}.sql'))}\n)" for name in SHARED]
    text = _text(f"{job}.sql")
    ctes += [f"job_{name} AS (\n{_job_relation(name)}\n)" for name in _dependencies(job)]
    body = _strip_comments(text)
    match = re.match(r"(?is)^with\s+(recursive\s+)?(.*)$", body)
    if match:
        head = "WITH RECURSIVE " if match.group(1) else "WITH "
        return head + ",\n".join(ctes) + ",\n" + match.group(2)
    return "WITH " + ",\n".join(ctes) + "\n" + body


def is_partial(job: str) -> bool:
    return _text(f"{job}.sql").lstrip().startswith("-- partial")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def oracle_queries() -> dict[str, str]:
    """Jobs whose whole result the SQL states."""
    return {job: reference_sql(job) for job in available() if not is_partial(job)}
