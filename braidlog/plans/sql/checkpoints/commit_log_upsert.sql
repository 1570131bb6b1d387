SELECT * FROM commit_entries
