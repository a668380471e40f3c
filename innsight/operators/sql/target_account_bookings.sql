SELECT property_id, grain, file_id, line_no, account, market_segment, has_breakfast, room_nights
FROM tagged
WHERE period = 'current' AND replace(lower(account), ' ', '') IN (
    '아고다', '부킹닷컴', '익스피디아e.c', '익스피디아h.c', '트립닷컴', '네이버', '홈페이지', '야놀자', '호텔타임',
    '트립비토즈', '마이리얼트립', '올마이투어', '타이드스퀘어', 'personal')
