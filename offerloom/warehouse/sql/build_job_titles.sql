select distinct famille || domaine || fiche as code_rome, libelle, code as code_appellation,
       left(code_rome, 3) as code_domaine, regexp_replace(libelle, '([^\s/]+) / [^\s/]+', '\1') as libelle_search
from rome_tree join ref_lists on list_name = 'metier' and label = libelle
where code is not null
  and trim(famille, ' ') != '' and trim(domaine, ' ') != '' and trim(fiche, ' ') != '' and trim(libelle, ' ') != ''
