with labelled as (
    select chart, coalesce(text, 'Non étiqueté') as text
    from offer_catalog
    unpivot include nulls (text for chart
        in (type_contrat, type_seniorite, nom_entreprise, nom_domaine, ville, competences))
)
select chart, label, count(*) as n, (row_number() over (partition by chart order by n desc, label))::int as rank
from (select chart, unnest(if(chart = 'competences', [trim(piece, ' ') for piece in string_split(text, ',')], [text]))
    as label
      from labelled)
group by chart, label
qualify chart like 'type%' or rank <= case chart when 'nom_entreprise' then 5 when 'competences' then 20 else 10 end
