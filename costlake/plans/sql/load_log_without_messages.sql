SELECT * FROM work_outcomes
