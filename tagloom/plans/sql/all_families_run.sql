-- Everything the four family runs store together: the union of their rows.
SELECT * FROM ({profile_tag_run}) p
UNION ALL SELECT * FROM ({spend_tag_run}) s
UNION ALL SELECT * FROM ({contact_tag_run}) c
UNION ALL SELECT * FROM ({campaign_tag_run}) m
