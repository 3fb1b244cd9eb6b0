"""Reporting period for the named queries. Operators and jobs take the period as arguments."""

from datetime import date, datetime

from starcensus.scope import Scope

AS_OF = datetime(2026, 8, 1)
SCOPE = Scope(last_day=date(2026, 6, 30))
