"""Record layouts of the legacy system's files."""

from clubstats.model import ID, get_table_spec

# Source columns for each target table, in file order. The first is the primary key.
LAYOUTS = {
    "members": ("member_id", "member_name", "email", "segment", "joined_on", "balance"),
    "payments": ("payment_id", "member_id", "paid_on", "amount"),
    "enrollments": ("enrollment_id", "member_id", "schedule_id", "enrolled_on"),
}

# Name of the worksheet that contains the records.
DATA_SHEET = "Datos"

# Staging columns, enough for the widest layout.
FIELDS = tuple(f"field_{index + 1}" for index in range(max(map(len, LAYOUTS.values()))))


def get_required_columns(target: str) -> list[str]:
    """Return the layout's id columns, which are required; all other columns are nullable."""
    return [
        name for name in LAYOUTS[target] if get_table_spec(target).columns[name] == ID
    ]
