"""Named jobs over a survey data folder.

Every public function here takes ``(spark, root)``, where ``root`` is a folder
holding the survey tables as Parquet (``paradata``, ``interviews``,
``interview_actions``, ``questionnaires``, ``report_config``), and returns a
DataFrame.
"""
