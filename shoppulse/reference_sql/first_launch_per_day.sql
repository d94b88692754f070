WITH {{launches}}
SELECT * FROM first_launches
