"""Role-based row-level security and column masking.

Policies are compiled to SQL text, because Spark re-resolves a view's SQL on every read.
They do not protect against direct file access, so restricted users should be given
governed views and no access to the underlying storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from farehouse.functions.text import sql_string_literal

ROLE = "role_name"
MASK = "MASKED"


@dataclass(frozen=True)
class RowAccess:
    """Row access policy: a role sees a row if the ``grants`` query has a match on ``role_name`` and ``column``."""

    column: str
    grants: str


@dataclass(frozen=True)
class Policies:
    """A table's access policies, applied to all roles not in ``privileged``.

    For those roles, values in the ``masked`` string columns, including nulls, are replaced by a constant.
    """

    privileged: Sequence[str]
    masked: Sequence[str] = ()
    row_access: RowAccess | None = None

    def query_as(self, source: str, columns: Sequence[str], role: str) -> str:
        """Build SQL that applies the policies to the ``source`` query for one role."""
        return f"SELECT * EXCEPT ({ROLE}) FROM ({self.query_as_each(source, columns, [role])})"

    def query_as_each(
        self, source: str, columns: Sequence[str], roles: Sequence[str]
    ) -> str:
        """Build SQL that returns the data visible to each role, with the role in ``role_name``."""
        privileged = ", ".join(
            sql_string_literal(role) for role in roles if role in self.privileged
        )
        restricted = ", ".join(
            sql_string_literal(role) for role in roles if role not in self.privileged
        )
        raw_cols = ", ".join(f"`{name}`" for name in columns)
        masked_cols = ", ".join(
            f"'{MASK}' AS `{name}`" if name in self.masked else f"`{name}`"
            for name in columns
        )

        queries = (
            [
                f"SELECT explode(array({privileged})) AS {ROLE}, {raw_cols} FROM ({source})"
            ]
            if privileged
            else []
        )
        if restricted and (access := self.row_access):
            grants = f"SELECT DISTINCT {ROLE}, {access.column} FROM ({access.grants}) WHERE {ROLE} IN ({restricted})"
            queries.append(
                f"SELECT {ROLE}, {masked_cols} FROM ({source}) JOIN ({grants}) USING ({access.column})"
            )
        elif restricted:
            queries.append(
                f"SELECT explode(array({restricted})) AS {ROLE}, {masked_cols} FROM ({source})"
            )
        return " UNION ALL ".join(queries)
