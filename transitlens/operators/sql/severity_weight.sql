-- feed rows
SELECT poll, pos, disruption_id, severity, sev_weight FROM weighted
