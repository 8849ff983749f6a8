"""The warehouse's silver and gold layers as plain SQL views.

An independent SQL engine given the six raw tables under their names can run
`with_views(sql)` to compute any report from the same rules, which is how the
DataFrame plans are cross-checked.
"""

from tallyhouse.operators.gold import GOLD_VIEWS_SQL
from tallyhouse.operators.silver import SILVER_VIEWS_SQL


def with_views(sql: str) -> str:
    """`sql` preceded by the silver and gold views as common table expressions."""
    views = {**SILVER_VIEWS_SQL, **GOLD_VIEWS_SQL}
    ctes = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n) result"
