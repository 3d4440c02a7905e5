SELECT * FROM buying_habits
