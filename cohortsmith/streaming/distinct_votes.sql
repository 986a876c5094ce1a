SELECT DISTINCT * EXCLUDE (id) FROM accounts_userquestionrecord
