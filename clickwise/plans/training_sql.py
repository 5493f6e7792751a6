"""DuckDB SQL equivalent of the only ``training`` plan that does not fit a model."""

from clickwise.plans.shared_sql import REQUESTS, saved_model_scores_sql

REQUEST_BATCH_SCORING = f"""
SELECT id, score, prediction FROM ad_requests JOIN {saved_model_scores_sql(REQUESTS)} USING (id)"""
