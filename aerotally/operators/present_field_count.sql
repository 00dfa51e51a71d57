len([field FOR field IN fields[1:10] IF field NOT IN ('', 'false')])
