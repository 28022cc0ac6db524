WITH loaded AS ${resume_interrupted_load}
SELECT * FROM ${summary_of_loaded_facts}
