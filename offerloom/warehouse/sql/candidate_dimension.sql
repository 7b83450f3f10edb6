select id_candidat, nom, prenom, adresse, email, tel, a.id as id_competence, b.id as id_softskill, c.id as id_metier,
       d.id as id_lieu, e.id as id_contrat, f.id as id_type_entreprise, g.id as id_seniorite, h.id as id_teletravail,
       i.id as id_domaine, salaire_min
from raw_candidat wishes
left join unnest(wishes.id_competence) a(id) on true
left join unnest(wishes.id_softskill) b(id) on true
left join unnest(wishes.id_metier) c(id) on true
left join unnest(wishes.id_lieu) d(id) on true
left join unnest(wishes.id_contrat) e(id) on true
left join unnest(wishes.id_type_entreprise) f(id) on true
left join unnest(wishes.id_seniorite) g(id) on true
left join unnest(wishes.id_teletravail) h(id) on true
left join unnest(wishes.id_domaine) i(id) on true
