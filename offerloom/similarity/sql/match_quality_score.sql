with profiles as (
    select max(similarity) as best, stddev_pop(similarity) as spread, avg((similarity > 0.7)::int) as relevant
    from {{ranked_similarities}} group by candidate_vector
)
select *, 0.4 * mean_best + 0.3 * diversity + 0.2 * coverage as score
from (select count(*) filter (kind = 'candidate') as candidates, count(*) filter (kind = 'offer') as offers
      from {{usable_vectors}}),
     (select avg(best) as mean_best, stddev_pop(best) as std_best, avg(spread) as diversity, avg(relevant) as coverage,
             avg((best >= 0.75)::int) as matched_share
      from profiles)
