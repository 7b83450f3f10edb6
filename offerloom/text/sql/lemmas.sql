-- Each listed word form with its first lemma.
select code as word, arg_min(label, entry_id) as lemma
from ref_lists where list_name = 'lemma' and label is not null
group by code
