"""Spark jobs for library catalogue and holdings data.

The package turns PICA+ catalogue records and the printed title and copy
listings of a museum's collections into monthly extracts of the copies that
may be digitised, reconciles them with hand-kept project lists, and builds
page-count, valuation and link reports.  Every step is a DataFrame
transformation planned by Catalyst.
"""

__all__ = ["session"]
