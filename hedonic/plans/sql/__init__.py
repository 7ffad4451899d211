"""Plain SQL statements of what several jobs compute, one ``.sql`` file per job.

They state the result in SQL over views named ``parcels``,
``parcel_transactions`` and ``land_use_types``, so the tests can check the
DataFrame jobs against an independent engine on the same tables.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    """Map of job name to its SQL text."""
    found = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            found[item.name[: -len(".sql")]] = item.read_text()
    return dict(sorted(found.items()))
