"""Feeds, audits and reports implemented as DataFrame transformations.

None of them modifies a stored table. A few materialize an intermediate result in the shared directory.
"""
