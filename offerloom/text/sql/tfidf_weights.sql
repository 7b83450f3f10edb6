with counts as (
    select id, word as term, count(*) as tf, count(*) over (partition by word) as df
    from {{description_words}} group by id, word
), products as (
    select *, tf * (ln((1 + (select count(*) from offer_catalog)) / (1 + df)) + 1) as product from counts
)
select id, term, tf, df, product / sqrt(sum(product * product) over (partition by id)) as weight from products
