with texts as (
    select id, array_to_string([coalesce(part, '') for part in [
        title, description, type_contrat, nom_domaine, ville, departement, region, pays, type_seniorite, nom_entreprise,
        categorie_entreprise, competences, types_competences, softskills_summary, softskills_details, nom_metier,
        code_postal]], '. ') as text
    from offer_catalog
), words as (
    select id, unnest(runs) as word, generate_subscripts(runs, 1) as place
    from (select id, regexp_extract_all(strip_accents(lower(text)), '[a-z0-9]+') as runs from texts)
), kept as (
    select id, place, coalesce(lemma, word) as token
    from words left join {{lemmas}} using (word)
    where not regexp_full_match(word, '[0-9]+') and length(token) > 1
      and word not in (select label from ref_lists where list_name = 'stopword' and label is not null)
      and token not in ('faire', 'sens', 'information', 'situation', 'environnement', 'france', 'preuve', 'dater',
          'etude',
                        'ingenieure', 'capacite', 'interlocuteur', 'vue', 'heure', 'action', 'technicienn')
)
select id, text, coalesce(string_agg(token, ' ' order by place), '') as clean_text
from texts left join kept using (id)
group by all
