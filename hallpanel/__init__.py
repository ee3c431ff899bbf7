"""hallpanel: Spark analytics over a hall x unit x day panel of slot-machine counters.

The package loads daily result snapshots and stored result pages into a deduplicated
star schema, derives payout and bonus rates, infers each unit's hidden setting from its
counts, and builds cross-tab reports, gap-aware rolling sums and ranks, backtests and
coverage audits.  Every operator is a plain ``DataFrame -> DataFrame`` function, and
every hall is handled in one plan with ``hall_id`` leading the grouping and window keys.
"""

__version__ = "0.1.0"
