with fact as ({fact_lines})
select * from fact
