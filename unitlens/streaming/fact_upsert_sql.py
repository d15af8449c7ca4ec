"""Independent SQL of the streamed current-fact table.

After the whole fact table has streamed through, the store holds exactly the
batch current-fact table, so the statement is the batch one.
"""

from unitlens.plans.fact_reports_sql import CURRENT_UNIT_FACTS_SQL

STREAMED_CURRENT_FACTS_SQL = CURRENT_UNIT_FACTS_SQL
