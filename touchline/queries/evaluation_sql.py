"""DuckDB reference SQL for :mod:`touchline.queries.evaluation`."""

DISTINCT_SCORES = "(SELECT DISTINCT * FROM model_scores)"

NORMALIZED_LABELS = f"""
SELECT score_id, run_id,
       CASE WHEN found = [1, 2, 3] THEN 'shifted' WHEN list_has_all([0, 1, 2], found) THEN 'kept'
            ELSE 'invalid' END AS label_status,
       CASE label_status WHEN 'shifted' THEN y_true - 1 WHEN 'kept' THEN y_true END AS label
FROM {DISTINCT_SCORES}
JOIN (SELECT run_id, list_sort(list_distinct(list(y_true))) AS found FROM model_scores GROUP BY ALL) USING (run_id)"""

DECIDED_OUTCOMES = f"""
SELECT score_id, run_id,
       CASE WHEN len([p FOR p IN probability IF p BETWEEN 0 AND 1]) = len(probability)
            THEN CASE len(probability) WHEN 1 THEN 2 WHEN 3 THEN 3 END END AS n_classes,
       CASE n_classes WHEN 2 THEN (probability[1] > 0.5)::INT
                      WHEN 3 THEN CASE WHEN probability[1] >= greatest(probability[2], probability[3]) THEN 0
                                       WHEN probability[2] >= probability[3] THEN 1 ELSE 2 END END AS predicted,
       if(n_classes = 2, ['not_home', 'home'], ['home', 'guest', 'draw'])[predicted + 1] AS outcome
FROM {DISTINCT_SCORES}"""

_LABELED_PREDICTIONS = f"""
SELECT * FROM ({NORMALIZED_LABELS}) JOIN ({DECIDED_OUTCOMES}) USING (score_id, run_id)
JOIN {DISTINCT_SCORES} USING (score_id, run_id) WHERE label < n_classes"""

CONFUSION_MATRIX = f"""
WITH judged AS ({_LABELED_PREDICTIONS})
SELECT run_id, n_classes, label::INT AS label, predicted::INT AS predicted, count(score_id) AS scores
FROM (SELECT *, unnest(range(n_classes)) AS predicted
      FROM (SELECT DISTINCT run_id, n_classes, unnest(range(n_classes)) AS label FROM judged))
LEFT JOIN judged USING (run_id, n_classes, label, predicted)
GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
WITH cells AS ({CONFUSION_MATRIX}),
classes AS (
    SELECT run_id, n_classes, label, scores AS hits,
           (sum(scores) OVER (PARTITION BY run_id, n_classes, label))::BIGINT AS support,
           coalesce(scores / nullif(sum(scores) OVER (PARTITION BY run_id, n_classes, predicted), 0), 0) AS p,
           coalesce(scores / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM cells QUALIFY label = predicted)
SELECT run_id, n_classes, label::VARCHAR AS entry, p AS precision, r AS recall, f AS f1, support FROM classes
UNION ALL SELECT run_id, n_classes, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY ALL
UNION ALL SELECT run_id, n_classes, 'weighted avg', wavg(p, support), wavg(r, support), wavg(f, support),
                 sum(support)::BIGINT FROM classes GROUP BY ALL
UNION ALL SELECT run_id, n_classes, 'accuracy', sum(hits) / sum(support) AS share, share, share, sum(support)::BIGINT
          FROM classes GROUP BY run_id, n_classes"""

LOSS_METRICS = f"""
SELECT run_id, n_classes, count(*) AS scores, avg(loss) AS log_loss, wavg(loss, weight) AS weighted_log_loss,
       avg((predicted = label)::INT) AS accuracy
FROM (SELECT *, 1 / count(*) OVER (PARTITION BY run_id, n_classes, label) AS weight,
             if(n_classes = 2, [1 - probability[1]] || probability, probability)[label + 1] AS p,
             -ln(greatest(p, 1e-12)) AS loss
      FROM ({_LABELED_PREDICTIONS}))
GROUP BY ALL"""

ACCURACY_BY_COMPETITION = f"""
SELECT competition, year(match_date)::INT AS year, count(*) AS scores, count(DISTINCT run_id) AS runs,
       avg((outcome = winning_team)::INT) AS accuracy, avg((winning_team = 'home')::INT) AS home_share
FROM {DISTINCT_SCORES} JOIN ({DECIDED_OUTCOMES}) USING (score_id, run_id) JOIN match_history USING (match_id)
WHERE n_classes = 3 AND winning_team IS NOT NULL
GROUP BY ALL"""

# Isotonic regression via the max-min formula: fit(i) = max over start <= i of min over end >= i of mean(start..end).
CALIBRATED_SCORES = f"""
WITH entries AS (
    SELECT score_id, if(n_classes = 2, 1, generate_subscripts(probability, 1) - 1)::INT AS class_index, run_id, label,
           n_classes, coalesce(scored_at < '2024-07-01' AND label < n_classes, false) AS fitted,
           unnest(probability) AS p
    FROM ({NORMALIZED_LABELS}) JOIN ({DECIDED_OUTCOMES}) USING (score_id, run_id) JOIN {DISTINCT_SCORES} USING (score_id, run_id)
    WHERE n_classes IS NOT NULL),
keyed AS (SELECT *, [run_id, n_classes, class_index] AS curve FROM entries),
points AS (
    SELECT curve, p, count(*) AS n, count(*) FILTER (label = class_index) AS hits FROM keyed WHERE fitted GROUP BY ALL),
means AS (
    SELECT curve, a.p AS start, b.p, sum(b.hits) OVER onward / sum(b.n) OVER onward AS mean
    FROM points a JOIN points b USING (curve) WHERE a.p <= b.p WINDOW onward AS (PARTITION BY curve, a.p ORDER BY b.p)),
fit AS (
    SELECT curve, p, max(least_mean) AS value
    FROM (SELECT *, min(mean) OVER (PARTITION BY curve, start ORDER BY p DESC) AS least_mean FROM means) GROUP BY ALL)
SELECT score_id, class_index, run_id, n_classes, fitted, e.p AS probability,
       CASE WHEN lo.p < hi.p THEN lo.value + (hi.value - lo.value) * (e.p - lo.p) / (hi.p - lo.p)
            ELSE coalesce(lo.value, hi.value) END AS calibrated
FROM keyed e ASOF LEFT JOIN fit lo ON lo.curve = e.curve AND lo.p <= e.p
             ASOF LEFT JOIN fit hi ON hi.curve = e.curve AND hi.p >= e.p"""
