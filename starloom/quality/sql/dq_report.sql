-- Both reports together.
SELECT * FROM ${silver_quality_report} UNION ALL SELECT * FROM ${gold_quality_report}
