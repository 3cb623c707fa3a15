"""The role-based access policy. Access is denied by default."""

from collections.abc import Mapping
from dataclasses import dataclass

from clubstats.access.masking import MaskingRule
from clubstats.model import TABLES, get_table_spec


class AccessDeniedError(PermissionError):
    """Raised when the policy denies a role access to a table."""


@dataclass(frozen=True)
class Grant:
    """A role's access to a table. Defaults to all rows and columns.

    ``own_rows`` restricts each trainer to the rows that belong to their own sessions.
    ``columns`` restricts the output to those columns, each derived by its masking rule.
    """

    own_rows: bool = False
    columns: Mapping[str, MaskingRule] | None = None

    def covers(self, other: "Grant") -> bool:
        """Return whether this grant allows at least the rows and columns that ``other`` does."""
        if self.own_rows and not other.own_rows:
            return False
        if self.columns is None or other.columns is None:
            return self.columns is None
        granted_rules = set(self.columns.values())
        return all(
            (source, method) in granted_rules or MaskingRule(source) in granted_rules
            for source, method in other.columns.values()
        )


# Maps role -> table -> grant. ``TABLE_WILDCARD`` matches unlisted tables; None denies access.
Policy = Mapping[str, Mapping[str, Grant | None]]
TABLE_WILDCARD = "*"

DEFAULT_POLICY: Policy = {
    "manager": {TABLE_WILDCARD: Grant()},
    "reception": {TABLE_WILDCARD: Grant(), "trainers": None},
    "trainer": {
        "classes": Grant(),
        "spaces": Grant(),
        "schedules": Grant(own_rows=True),
        "enrollments": Grant(own_rows=True),
        "members": Grant(
            own_rows=True,
            columns={
                "member_id": MaskingRule("member_id"),
                "member_name": MaskingRule("member_name", "redact"),
                "segment": MaskingRule("segment"),
            },
        ),
    },
}


def find_grant(policy: Policy, role: str, table_name: str) -> Grant | None:
    """Return the role's grant for an unqualified table name, or None if it has none."""
    grants = policy.get(role, {})
    return grants.get(table_name, grants.get(TABLE_WILDCARD))


def require_grant(policy: Policy, role: str, table_name: str) -> Grant:
    """Return the role's grant on a table. Raise if the table or role is unknown or access is denied."""
    spec = get_table_spec(table_name)
    grant = find_grant(policy, role, spec.name)
    if grant is None or spec not in TABLES:
        raise AccessDeniedError(f"role {role!r} may not receive {table_name}")
    return grant
