-- ROC AUC of each external score alone, by counting (positive, negative) pairs; ties count half.
WITH long AS (
    SELECT 'EXT_SOURCE_1' AS score_column, EXT_SOURCE_1 AS s, TARGET FROM application_train
    UNION ALL SELECT 'EXT_SOURCE_2', EXT_SOURCE_2, TARGET FROM application_train
    UNION ALL SELECT 'EXT_SOURCE_3', EXT_SOURCE_3, TARGET FROM application_train
), rows AS (SELECT * FROM long WHERE s IS NOT NULL AND TARGET IS NOT NULL),
counts AS (
    SELECT score_column, COUNT(*) AS rows, COUNT(*) FILTER (WHERE TARGET = 1) AS positives,
           COUNT(*) FILTER (WHERE TARGET <> 1) AS negatives
    FROM rows GROUP BY score_column
), pairs AS (
    SELECT p.score_column,
           SUM(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS wins
    FROM rows p JOIN rows n ON p.score_column = n.score_column AND p.TARGET = 1 AND n.TARGET <> 1
    GROUP BY p.score_column
)
SELECT c.score_column, c.rows, c.positives,
       CASE WHEN c.positives > 0 AND c.negatives > 0 THEN pr.wins / (c.positives * c.negatives) END AS auc
FROM counts c LEFT JOIN pairs pr USING (score_column)
