-- The headline keywords of each category, in order of priority.
CASE WHEN regexp_matches(lower($1), 'pilpres|pemilihan|pemerintah|dpr|presiden|menteri') THEN 'politics'
     WHEN regexp_matches(lower($1), 'ekonomi|bisnis|pasar|saham|rupiah|inflasi|bank') THEN 'economy'
     WHEN regexp_matches(lower($1), 'olahraga|sepak bola|bulu tangkis|tenis|balap') THEN 'sports'
     WHEN regexp_matches(lower($1), 'teknologi|aplikasi|startup|ai|gadget|digital') THEN 'technology'
     WHEN regexp_matches(lower($1), 'hiburan|film|musik|selebriti|artis') THEN 'entertainment'
     WHEN regexp_matches(lower($1), 'kesehatan|medis|dokter|rumah sakit|virus|vaksin') THEN 'health'
     WHEN regexp_matches(lower($1), 'pendidikan|sekolah|universitas|mahasiswa|kampus') THEN 'education'
     ELSE 'general' END
