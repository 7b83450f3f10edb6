with wordings as (
    select distinct arrival_id, salaire.libelle as text,
           regexp_extract(text, 'de (\d+[.,]\d+)(?: [àa] (\d+[.,]\d+))? Euros', ['low', 'high']) as ends
    from feed_b where text is not null
)
select arrival_id,
       [name for name in ['Mensuel', 'Annuel', 'Horaire', 'Journalier', 'Hebdomadaire'] if contains(text, name)][1]
           as period,
       try_cast(replace(ends.low, ',', '.') as double) as amount_min,
       try_cast(replace(ends.high, ',', '.') as double) as amount_max,
       try_cast(regexp_extract(text, 'sur (\d+) mois', 1) as int) as "months",
       amount_min * case period when 'Mensuel' then coalesce("months", 12) when 'Horaire' then 1820
                         when 'Journalier' then 260 when 'Hebdomadaire' then 52 else 1 end as annual_salary
from wordings
