WITH results AS (
    SELECT result_id, doc -> 'box' AS box,
           CASE WHEN json_type(doc) != 'OBJECT' THEN 'unreadable'
                WHEN json_type(doc, 'box') != 'NULL' THEN 'box'
                WHEN json_type(doc, 'results_dict') != 'NULL' THEN 'flat'
                ELSE 'empty' END AS layout
    FROM (SELECT DISTINCT result_id, if(json_valid(payload), payload, 'null')::JSON AS doc FROM validator_results)
),
chosen AS (
    SELECT *, list_transform(
        [['p', 'P'], ['r', 'R'], ['f1'], ['ap50', 'ap_50', 'ap_0.5'], ['ap', 'maps'],
         ['P_mean'], ['R_mean'], ['f1_mean'], ['map50', 'map_50'], ['map', 'map50_95']],
        lambda aliases: box -> ('/' || list_filter(aliases, lambda key: list_contains(json_keys(box), key))[1])
    ) AS raw
    FROM results
),
converted AS (
    SELECT *, list_transform(raw, lambda value, i: list_transform(
        if(i <= 5, coalesce(value ->> '$[*]', []), [value ->> '$']),
        lambda t: if(regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(t AS DOUBLE), NULL)
    )) AS v
    FROM chosen
)
SELECT result_id, layout, v[1] AS precisions, v[2] AS recalls, v[3] AS f1_scores, v[4] AS ap50s, v[5] AS aps,
       means[1] AS precision, means[2] AS recall, means[3] AS f1_score, v[9][1] AS map50, v[10][1] AS map50_95
FROM (
    SELECT *, list_transform([1, 2, 3], lambda i: CASE WHEN json_type(raw[i + 5]) != 'NULL' THEN v[i + 5][1]
                                                       WHEN list_count(v[i]) = len(v[i]) THEN list_avg(v[i]) END) AS means
    FROM converted
)
