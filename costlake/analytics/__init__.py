"""Reports over loaded cost data, implemented as DataFrame transformations.

Inputs are delivered line items (``lines``) or the latest reading of each daily cost
(``daily_costs``). To report on stored tables, first convert their rows with ``as_delivered_lines``
or ``as_readings`` from ``operators.lineage``.

Amounts are summed exactly to ten decimal places, treating null as 0. They are never summed across
currencies, or across scopes, which may overlap. Null keys form their own group and string
comparisons are exact.
"""
