with lists as (
    select k, threshold::double as threshold, candidate_vector,
           coalesce(list(rank order by rank) filter (similarity >= threshold), []) as hits
    from {{ranked_similarities}}, (values (3), (5), (10)) ks(k), (values (0.65), (0.75), (0.85)) thresholds(threshold)
    where rank <= k group by all
), points as (
    select k, threshold, avg(list_contains(hits, 1)::int) as recall_at_1, avg((len(early) > 0)::int) as recall_at_5,
           avg(len(early) / 5) as precision_at_5,
           avg(coalesce(list_sum([1 / log2(r + 1) for r in early])
                        / list_sum([1 / log2(r + 1) for r in generate_series(1, len(early))]), 0)) as ndcg_at_5,
           avg(1 / hits[1]) as mrr, avg(len(hits) / k) as non_zero_ratio
    from (select *, [r for r in hits if r <= 5] as early from lists) group by all
)
select *, row_number() over (order by round(precision_at_5, 9) desc, k, threshold) = 1 as is_best from points
